"""Perplexity-based quality filtering with a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.llm.corpus import document_id, text_or_empty
from macroseries.llm.kneser_ney import KneserNeyModel
from macroseries.llm.scratch import ScratchSpace
from macroseries.operators.skew import lookup_join

# Hold out one in N trusted texts from training to calibrate on unseen high-quality text.
_CALIBRATION_SHARE = 4


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    quantile: float = 0.99,
    threshold_factor: float = 1.15,
    min_examples: int = 5,
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, `tier`, `threshold` and `kept` for each input row.

    The model is trained on documents whose `doc_id` is in `trusted_ids`, with a quarter of their
    texts held out. Each language's threshold is `threshold_factor` times the `quantile` of its
    held-out perplexities, and a document is kept unless its perplexity exceeds that. The filter
    therefore drops text that scores worse than trusted text, not a fixed fraction of the corpus.
    `tier` is `head`, `middle` or `tail` by perplexity tertile over all documents in the language,
    with ties assigned to the better tier.

    A language with fewer than `min_examples` held-out texts cannot be calibrated: its threshold is
    null and all its documents are kept. A null `lang` is treated as a separate language. An empty
    text is scored on its end marker alone. Rows with a null id are scored but never trusted, and
    duplicate rows are each counted.
    """
    scratch = ScratchSpace(docs.sparkSession, "quality")
    trusted = trusted_ids.select(document_id(), F.lit(True).alias("trusted")).distinct()
    texts = docs.select(document_id(), "lang", text_or_empty().alias("text"))
    texts = lookup_join(texts, scratch.store("trusted", trusted), ["doc_id"], "left")
    # Split on text rather than id so duplicates of a held-out text cannot leak into training.
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_SHARE)) == 0
    model = KneserNeyModel.train(texts.filter(F.col("trusted") & ~is_held_out), order)
    texts = texts.withColumn("example", F.col("trusted") & is_held_out)
    scores = model.score(texts, ["doc_id", "lang", "example"])
    scores = scratch.store(
        "scores", scores.withColumn("perplexity", F.round("perplexity", 6))
    )
    scores = scores.withColumn("language", F.struct("lang"))

    log_ppl = _bucket_perplexity(F.col("perplexity"))
    threshold = threshold_factor * F.exp(
        F.percentile(F.when(F.col("example"), log_ppl), quantile)
    )
    thresholds = scores.groupBy("language").agg(
        F.when(F.count_if("example") >= min_examples, threshold).alias("threshold"),
        F.percentile(log_ppl, [1 / 3, 2 / 3]).alias("thirds"),
    )
    tier = F.when(log_ppl <= F.col("thirds")[0], "head").when(
        log_ppl <= F.col("thirds")[1], "middle"
    )
    return lookup_join(scores, thresholds, ["language"]).select(
        "doc_id",
        "lang",
        "perplexity",
        tier.otherwise("tail").alias("tier"),
        "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias(
            "kept"
        ),
    )


def _bucket_perplexity(perplexity: Column) -> Column:
    """Return log perplexity in 0.1% steps, so exact quantiles need only a few thousand counters."""
    return F.round(F.log(perplexity), 3)
