"""Test prompts, completions and loss masks for preference pairs. All chat turns are synthetic."""

import random
import re
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from riskloom.llm.preferences import ChatTemplate, format_preferences
from riskloom.sources.tables import create_local_df
from tests.support import assert_rows, physical_plan

TEMPLATE = ChatTemplate("<", ":", ">", trained_role="a", missing_role="?")
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
TEXT_COLUMNS = ("prompt", "chosen", "rejected", "chosen_mask", "rejected_mask")


def _format(spark, chosen, rejected, **options):
    conflicting_columns = dict.fromkeys(
        ["part", "message", "is_chosen", *TEXT_COLUMNS], lit(0)
    )
    input_dfs = (
        create_local_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_columns)
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, TEMPLATE, **options)


def _reference_format(chosen, rejected):
    def render_text(turns):
        return "".join(f"<{role}:{content}>" for role, content in turns)

    def render_mask(turns):
        return "".join(
            "000" + str(int(role == "a")) * (len(content) + 1)
            for role, content in turns
        )

    prefix_length = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    )
    suffixes = chosen[prefix_length:], rejected[prefix_length:]
    generation_prompt = (
        "<a:" if all(suffix and suffix[0][0] == "a" for suffix in suffixes) else ""
    )
    completions = (
        render(suffix)[len(generation_prompt) :]
        for render in (render_text, render_mask)
        for suffix in suffixes
    )
    return (
        prefix_length,
        render_text(chosen[:prefix_length]) + generation_prompt,
        *completions,
    )


def test_common_prefix_becomes_prompt(spark):
    prefix = [(1, 0, "u", "hi"), (1, 1, "a", "yo"), (1, 2, "u", "2+2")]
    chosen = [*prefix, (1, 3, "a", "4😀"), (1, 4, "u", "ok")]
    rejected = [*prefix, (1, 3, "a", "5"), (1, 4, "u", "ok")]
    formatted = _format(spark, chosen, rejected)
    plan = physical_plan(formatted)
    prompt = "<u:hi><a:yo><u:2+2><a:"
    assert_rows(
        formatted,
        [(1, 0, 3, prompt, "4😀><u:ok>", "5><u:ok>", "111000000", "11000000")],
    )
    assert plan.count("Exchange hash") == 1 and not re.search(
        "Python|Arrow|NestedLoop", plan
    )


@pytest.mark.parametrize("turns_per_part", [3, 1_024])
def test_concatenated_parts_match_full_conversation_rendering(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns(max_turns):
        roles = rng.choices("aau", k=rng.randint(0, max_turns))
        return [(role, rng.choice(["", "x", "é\n"])) for role in roles]

    prefixes = {
        n: [("u", "q" * 100_000 * (n == 0)), *generate_turns(7)] for n in range(150)
    }
    versions = [
        {n: prefix + generate_turns(6) for n, prefix in prefixes.items()}
        for _ in range(2)
    ]
    rows = (
        [(n, k, *turn) for n in prefixes for k, turn in enumerate(v[n])]
        for v in versions
    )
    parts = (
        _format(spark, *rows, turns_per_part=turns_per_part)
        .toPandas()
        .sort_values("part")
    )
    concatenated = parts.groupby("conv_id")[["shared_turns", *TEXT_COLUMNS]].sum()
    expected = [
        (n, *_reference_format(*(version[n] for version in versions))) for n in prefixes
    ]
    assert list(concatenated.itertuples(name=None)) == expected
    assert parts.chosen.str.count(">").max() <= turns_per_part


def test_handles_nulls_duplicates_ties_and_missing_versions(spark):
    edge_cases = [(None, 1, "u", "z"), (None, 1, "u", "y"), (None, None, None, None)]
    chosen = [
        *edge_cases,
        *edge_cases,
        (None, 2, "a", None),
        (2, 0, "a", "alone"),
        (3, 0, "a", "same"),
    ]
    rejected = [*reversed(edge_cases), (None, 2, "a", "no"), (3, 0, "a", "same")]
    assert_rows(
        _format(spark, chosen, rejected).select("conv_id", *TEXT_COLUMNS),
        [
            (None, "<?:><u:y><u:z><a:", ">", "no>", "1", "111"),
            (2, "", "<a:alone>", "", "000111111", ""),
            (3, "<a:same>", "", "", "", ""),
        ],
    )
    assert _format(spark, [], []).isEmpty()
