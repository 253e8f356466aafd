"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, and
consumes the previous stage's full output. All stages except the last preserve the input schema.
Rows with a null id are dropped, and rows sharing an id count as one document until mixing
upsamples it. Null and empty texts fail the quality filter, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sparkworks.llm.bpe import encode_and_decode
from sparkworks.llm.exact_dedup import drop_exact_duplicates
from sparkworks.llm.mixing import apply_mix, plan_mix, round_robin_weights
from sparkworks.llm.near_dedup import drop_near_duplicates
from sparkworks.llm.quality import drop_low_quality, get_trusted_ids
from sparkworks.llm.queries import SOURCE_WEIGHTS, read_table
from sparkworks.llm.tables import store
from sparkworks.llm.vocabulary import read_vocabulary
from sparkworks.plans.staging import release_stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the trusted documents."""
    return drop_low_quality(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, similarity cutoff 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, with one row per repeat."""
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as ``(doc_id, token_ids, n_tokens, decoded_sha256)``.

    ``decoded_sha256`` must match the digest of the original text.
    """
    return encode_and_decode(docs, read_vocabulary()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, staging intermediate results in the shared directory."""
    first_stage, *middle_stages, last_stage = (stage_fn for _, stage_fn in STAGES)
    docs = store(first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir))
    for stage_fn in middle_stages:
        previous_docs = docs
        docs = store(stage_fn(spark, docs, sf_dir))
        release_stage(previous_docs)
    return last_stage(spark, docs, sf_dir)
