"""Format chosen and rejected conversations for preference training using Spark built-ins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    repeat,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from riskloom.sources.scratch import materialize

TURNS_PER_PART = 1_024
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(lit(self.turn_start), role, lit(self.role_end))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return concat(self.header(turn.role), turn.text, lit(self.turn_end))

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Build a per-character loss mask: 1 for ``trained_role`` text and ``turn_end``, else 0."""

        def mask_turn(turn: Column) -> Column:
            mask_value = when(turn.role == self.trained_role, "1").otherwise("0")
            return concat(
                repeat(lit("0"), length(self.header(turn.role))),
                repeat(mask_value, length(turn.text) + len(self.turn_end)),
            )

        return array_join(transform(turns, mask_turn), "")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation pair as a prompt (the common prefix of turns) and two completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``, and number turns from the same
    start; other columns are ignored. The result has ``conv_id``, ``part``, ``shared_turns``,
    ``prompt``, the completions ``chosen`` and ``rejected``, and ``chosen_mask`` and
    ``rejected_mask`` (see ``ChatTemplate.mask``). Concatenating the prompt and a completion gives
    that version's full text. If both completions start with a ``trained_role`` turn, its header
    moves to the end of the prompt.

    Each conversation produces one row, with part 0, unless its turn numbers reach
    ``turns_per_part``. It is then split across rows whose texts and masks concatenate in ``part``
    order, which limits how much of a conversation a task holds at once.

    Rows are deduplicated. Turns with the same number are sorted by role and text, and null turn
    numbers sort first. A null role defaults to ``missing_role``, null text defaults to an empty
    string, and null ids are grouped as one conversation. Identical versions have empty completions.
    If a version is missing, its completion and the prompt are both empty.
    """
    turns = _render_turns(chosen, True, template, turns_per_part).union(
        _render_turns(rejected, False, template, turns_per_part)
    )
    parts = _group_turns_by_part(turns).join(
        _find_divergence_points(turns), expr("conv_id <=> forked_id"), "left"
    )

    def turns_match(left: Column, right: Column) -> Column:
        return left.role.eqNullSafe(right.role) & left.text.eqNullSafe(right.text)

    matches = array_append(zip_with(*_SIDES, turns_match), False)
    prefix_length = when(col("part") > col("forked_part"), 0).otherwise(
        array_position(matches, False).cast("int") - 1
    )
    split_parts = parts.withColumn("shared_turns", prefix_length).select(
        "conv_id",
        "part",
        "shared_turns",
        F.slice("chosen", 1, "shared_turns").alias("prompt"),
        *(
            F.slice(side, col("shared_turns") + 1, size(side)).alias(side)
            for side in _SIDES
        ),
        coalesce(col("part") == col("forked_part"), lit(True)).alias("forks_here"),
    )
    starts_with_reply = [get(side, 0).role == template.trained_role for side in _SIDES]
    generation_prompt = when(
        col("forks_here") & starts_with_reply[0] & starts_with_reply[1],
        template.header(lit(template.trained_role)),
    ).otherwise("")
    completion_start = length(generation_prompt) + 1
    return split_parts.select(
        "conv_id",
        "part",
        "shared_turns",
        concat(template.render(col("prompt")), generation_prompt).alias("prompt"),
        *(substr(template.render(col(s)), completion_start).alias(s) for s in _SIDES),
        *(
            substr(template.mask(col(s)), completion_start).alias(f"{s}_mask")
            for s in _SIDES
        ),
    )


def _render_turns(
    turns: DataFrame, is_chosen: bool, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    message = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return turns.select(
        "conv_id",
        expr(f"greatest(turn, 0) DIV {turns_per_part} AS part"),
        lit(is_chosen).alias("is_chosen"),
        message.alias("message"),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect the sorted, distinct turns of both versions for each conversation part."""
    return turns.groupBy("conv_id", "part").agg(
        expr("sort_array(collect_set(message) FILTER (WHERE is_chosen)) AS chosen"),
        expr(
            "sort_array(collect_set(message) FILTER (WHERE NOT is_chosen)) AS rejected"
        ),
    )


def _find_divergence_points(turns: DataFrame) -> DataFrame:
    """Find the first part where the two versions differ in each multi-part conversation.

    Multi-part conversations are rare. Both tables are materialized so that Spark knows their size
    and can broadcast them when they are small, avoiding another shuffle of the texts.
    """
    multipart_ids = materialize(
        turns.filter("part > 0").selectExpr("conv_id AS forked_id").distinct()
    )
    parts = _group_turns_by_part(
        turns.join(multipart_ids, expr("conv_id <=> forked_id"), "left_semi")
    )
    return materialize(
        parts.filter("chosen.role != rejected.role OR chosen.text != rejected.text")
        .groupBy(col("conv_id").alias("forked_id"))
        .agg(F.min("part").alias("forked_part"))
    )
