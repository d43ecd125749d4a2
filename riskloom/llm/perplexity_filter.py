"""Filter documents by per-language perplexity under a model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, expr, log, struct

from riskloom.llm.kneser_ney import KneserNeyModel
from riskloom.operators.joins import lookup_join
from riskloom.sources.scratch import materialize

KEEP_FRACTION = 0.9
# Perplexities are compared in 0.1% bins, which leaves a few thousand distinct values per language.
BINS_PER_NAT = 1_000


def evaluate_perplexity_filter(
    docs: DataFrame, model: KneserNeyModel, kept_share: float = KEEP_FRACTION
) -> DataFrame:
    """Return ``lang``, ``n_predicted``, ``perplexity``, ``threshold`` and ``kept`` per ``doc_id``.

    Each language's threshold is the lowest bin at which the cumulative fraction of its documents
    reaches ``kept_share``, so ties are kept or dropped together. It is computed from a histogram,
    so partial aggregation keeps the shuffle small even when the data is skewed to one language.

    Null is treated as a separate language. Rows with the same id count as one document and use
    their minimum ``lang``.
    """
    if not 0 < kept_share <= 1:
        raise ValueError("the kept share must be above 0 and at most 1")
    doc_languages = docs.groupBy(col("doc_id").cast("long").alias("id")).agg(
        F.min("lang").alias("lang")
    )
    scored = materialize(
        model.perplexities(docs).join(doc_languages, expr("doc_id <=> id")).drop("id")
    ).withColumns(
        {"language": struct("lang"), "step": ceil(log("perplexity") * BINS_PER_NAT)}
    )
    window = Window.partitionBy("language")
    cumulative_fraction = F.sum("count").over(window.orderBy("step")) / F.sum(
        "count"
    ).over(window)
    thresholds = (
        scored.groupBy("language", "step")
        .count()
        .withColumn("reached", cumulative_fraction)
        .filter(col("reached") >= kept_share)
        .groupBy("language")
        .agg(F.min("step").alias("last_step"))
    )
    return lookup_join(scored, thresholds, ["language"]).select(
        "doc_id",
        "lang",
        "n_predicted",
        "perplexity",
        exp(col("last_step") / BINS_PER_NAT).alias("threshold"),
        expr("step <= last_step AS kept"),
    )
