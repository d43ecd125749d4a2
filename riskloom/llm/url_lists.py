"""Judging web captures by the block and allow lists as they stood at fetch time.

Everything here is built-in functions. A rule is a host, which covers its subdomains, and optionally
a path, which covers the paths below it: ``example.com`` or ``example.com/forum``. Hosts are
compared without case, user, port and final dot. Paths are compared as written, by whole segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from riskloom.functions.sqltext import quote
from riskloom.operators.joins import lookup_join
from riskloom.sources.scratch import materialize

# What a list entry can do, from the weakest to the strongest.
ACTIONS = ("remove", "allow", "block")
_SCHEME_AND_USER = r"(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?"
_URL_PATTERN = rf"^\s*{_SCHEME_AND_USER}(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_MATCH_COLUMNS = ("action", "list_name", "rule", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries as ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to``.

    An entry has ``list_name``, ``rule``, ``action`` (one of ``ACTIONS``), the date ``listed_on``
    and, optionally, the date ``expires_on``. It holds from the start of its date, in UTC, until it
    expires or the same list has a later entry for the rule. ``valid_to`` is exclusive, and null if
    the entry still holds.

    Of a list's entries for one rule and date, the strongest action counts, with its latest expiry.
    Entries without a host, a date or a known action are ignored. A null list name is the empty one.
    """
    expiry = col("expires_on") if "expires_on" in entries.columns else lit(None)
    dated = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _format_rule(*_parse_host_and_path(col("rule"))).alias("rule"),
        col("listed_on").cast("date").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
            expiry.isNull().alias("lasting"),
            expiry.cast("date").alias("expires_on"),
            "action",
        ).alias("entry"),
    ).filter("rule RLIKE '^[^/]' AND valid_from IS NOT NULL AND entry.strength > 0")
    # After the aggregate a window has one row per date, however many entries the rule has.
    by_date = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    next_entry = lead("valid_from").over(by_date)
    return (
        dated.groupBy("list_name", "rule", "valid_from")
        .agg(F.max("entry").alias("entry"))
        .withColumn("valid_to", least(next_entry, "entry.expires_on"))
        .select("list_name", "rule", "entry.action", "valid_from", "valid_to")
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge each capture's ``url`` by the list entries that held at its time ``fetched_at``.

    Adds ``blocked``, and the ``action``, ``list_name``, ``rule``, ``valid_from`` and ``valid_to``
    of the deciding entry; columns of these names are replaced. The rule with the longest host
    decides, then that with the longest path. Between lists, blocking wins, and then the last name.

    Every row stays, repeated or not. One that no entry covers, or that has no host or time, is not
    blocked and has nulls for the entry. A time without a zone means UTC.

    Captures are first reduced to distinct sites and days, so the as-of join sees a busy host once a
    day. The verdicts go back through joins that salt frequent keys.
    """
    intervals = materialize(build_validity_intervals(entries))
    depths = [
        zeroifnull(F.max(size(parts))) for parts in _parse_host_and_path(col("rule"))
    ]
    labels, segments = intervals.agg(*depths).first()
    # No rule looks deeper into an address than this, so deeper parts cannot change a verdict.
    host, path = _parse_host_and_path(col("url"))
    site = _format_rule(
        reverse(F.slice(reverse(host), 1, labels)), F.slice(path, 1, segments)
    )
    added = ("blocked", *_MATCH_COLUMNS)
    kept = [quote(name) for name in captures.columns if name.lower() not in added]
    keyed = captures.select(
        site.alias("site"),
        _get_utc_fetch_date(captures).alias("day"),
        struct(*kept).alias("capture"),
    )
    asked = materialize(
        _explode_candidate_rules(keyed.select("site", "day").dropna().distinct())
    )
    verdicts = (
        lookup_join(
            asked, _join_entries_as_of(asked, intervals), ["rule", "day"], "inner"
        )
        .groupBy("site", "day")
        .agg(max_by("entry", struct("labels", "segments")).alias("entry"))
    )
    return lookup_join(keyed, verdicts, ["site", "day"]).select(
        "capture.*",
        expr("entry.action <=> 'block' AS blocked"),
        *(f"entry.{name}" for name in _MATCH_COLUMNS),
    )


def _join_entries_as_of(asked: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join: for each asked ``rule`` and ``day``, the deciding ``entry`` if there is one.

    Intervals and questions share a timeline for each list and rule, on which each question takes
    the last interval that has begun. A timeline has at most two rows a day.
    """
    listed = intervals.groupBy("rule").agg(collect_set("list_name").alias("lists"))
    questions = (
        asked.select("rule", "day")
        .distinct()
        .join(listed, "rule")
        .select(explode("lists").alias("list_name"), "rule", "day")
    )
    beginnings = intervals.select(
        "list_name",
        "rule",
        col("valid_from").alias("day"),
        struct(*_MATCH_COLUMNS).alias("begins"),
    )
    so_far = Window.partitionBy("list_name", "rule").orderBy("day", isnull("begins"))
    return (
        questions.unionByName(beginnings, allowMissingColumns=True)
        .withColumn("entry", last("begins", ignorenulls=True).over(so_far))
        .filter(
            "begins IS NULL AND entry IS NOT NULL AND coalesce(day < entry.valid_to, true)"
        )
        .groupBy("rule", "day")
        .agg(F.max("entry").alias("entry"))
    )


def _explode_candidate_rules(sites: DataFrame) -> DataFrame:
    """A row for every ``rule`` that covers a ``site``, with its ``labels`` and ``segments``."""
    rule = _format_rule(
        F.slice("host", -col("labels"), "labels"), F.slice("path", 1, "segments")
    )
    return (
        sites.filter("site RLIKE '^[^/]'")
        .withColumns(dict(zip(["host", "path"], _parse_host_and_path(col("site")))))
        .withColumn("labels", expr("explode(sequence(1, size(host)))"))
        .withColumn("segments", expr("explode(sequence(0, size(path)))"))
        .select("site", "day", "labels", "segments", rule.alias("rule"))
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """The labels of an address's host and the segments of its path."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")


def _format_rule(host: Column, path: Column) -> Column:
    return concat_ws("/", array_join(host, "."), path)


def _get_utc_fetch_date(captures: DataFrame) -> Column:
    if isinstance(captures.select("fetched_at").schema[0].dataType, TimestampType):
        return expr("date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))")
    return col("fetched_at").cast("date")
