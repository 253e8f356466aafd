"""A quality filter that rejects documents with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from sparkworks.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    store,
    exclude_documents,
)
from sparkworks.operators.joins import join_unique
from sparkworks.plans.sizing import measure

# Quantiles come from a histogram of all log perplexities and are accurate to one bin (0.1%).
_BINS_PER_NAT = 1000


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of rows labelled as good quality and not labelled as toxic."""
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    prune: bool = True,
    quantile: float = 0.5,
    slack: float = 5.0,
    word_spread: float = 6.0,
    memorisation_threshold: float = 5.0,
) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, perplexity, max_perplexity, trained, kept)`` per document.

    For each language, a Kneser-Ney model is trained on all documents listed in ``trusted_ids``;
    see :func:`fit_kneser_ney` for ``order`` and ``prune``. A document is kept if its perplexity is
    at most ``slack`` times its language's ``quantile``, computed over both trusted and untrusted
    documents. Perplexity is noisy for short texts, so the log threshold is raised by
    ``word_spread / sqrt(n_tokens)``, about one standard error. With ``slack=1`` and
    ``word_spread=0``, a fixed fraction is dropped. The defaults reject only extreme outliers, so a
    clean corpus loses very few documents. Without ``prune``, the model fits trusted text far better
    than other clean text, so a language with mostly trusted documents needs a higher ``slack``.

    To keep duplicates from skewing a language's threshold, texts with equal length and perplexity
    count once in the quantile. Texts with perplexity below ``memorisation_threshold`` are excluded
    from it: they are near-duplicates of trusted text that the model has memorised.

    Text that is null or has no words is rejected. Null is treated as a regular language. A language
    with no trusted text cannot be scored: perplexity is null and all its texts are kept. Rows with
    a null id are dropped, and the rest are deduplicated by id.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"quantile must lie in (0, 1], not {quantile}")
    docs = select_id_and_text(deduplicate_by_id(docs), "lang")
    trusted_ids = trusted_ids.select(
        F.col("doc_id").cast("bigint"), F.lit(True).alias("trained")
    )
    trusted_ids = measure(trusted_ids.distinct())
    model = fit_kneser_ney(
        join_unique(docs, trusted_ids, "doc_id", "inner"), order, prune=prune
    )

    doc_metadata = join_unique(docs.select("doc_id", "lang"), trusted_ids, "doc_id")
    scored = store(
        doc_metadata.join(compute_perplexities(docs, model), "doc_id").withColumns(
            {"trained": F.isnotnull("trained"), "language": F.xxhash64("lang")}
        )
    )
    model.release()

    quantile_input = scored.where(F.col("perplexity") >= memorisation_threshold)
    quantile_input = quantile_input.select(
        "language", "n_tokens", "perplexity"
    ).distinct()
    with_quantiles = join_unique(
        scored, _estimate_quantiles(quantile_input, quantile), "language"
    )
    max_perplexity = (
        slack
        * F.col("quantile")
        * F.exp(word_spread / F.sqrt(F.nullifzero("n_tokens")))
    )
    return with_quantiles.withColumn("max_perplexity", max_perplexity).selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "max_perplexity",
        "trained",
        "n_tokens > 0 AND coalesce(perplexity <= max_perplexity, true) AS kept",
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the documents kept by :func:`score_quality`, with all their columns."""
    return exclude_documents(docs, score_quality(docs, trusted_ids).where("NOT kept"))


def _estimate_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return perplexity quantiles as ``(language, quantile)``, rounded up to a bin edge."""
    bin_index = F.ceil(F.log("perplexity") * _BINS_PER_NAT).alias("step")
    histogram = scored.groupBy("language", bin_index).count()
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("step")) / F.sum("count").over(
        language_window
    )
    return (
        histogram.withColumn("share", cdf)
        .where(F.col("share") >= quantile)
        .groupBy("language")
        .agg(F.exp(F.min("step") / _BINS_PER_NAT).alias("quantile"))
    )
