"""LLM data operators exposed as ``query(spark, data_dir)`` functions.

The data directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Queries
expressible in SQL have a ``*_SQL`` constant with a DuckDB reference query used by the tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.bpe import encode_and_decode
from sparkworks.llm.exact_dedup import find_exact_duplicates
from sparkworks.llm.language_id import fit_language_models, identify_languages
from sparkworks.llm.line_dedup import drop_common_lines
from sparkworks.llm.maxscore import quantise, top_k_search
from sparkworks.llm.mixing import plan_mix, round_robin_weights
from sparkworks.llm.near_dedup import find_near_duplicates
from sparkworks.llm.quality import score_quality, get_trusted_ids
from sparkworks.llm.sketches import SimilarityConfig
from sparkworks.llm.substring_dedup import drop_repeated_passages
from sparkworks.llm.tables import select_id_and_text, deduplicate_by_id
from sparkworks.llm.vocabulary import read_vocabulary
from sparkworks.queries.tables import table_path

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th vector by quantised inner product."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            list_dot_product(q.weights, c.weights)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 10
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a corpus-sized mix, using up to 3 epochs."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 4-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


COMMON_LINE_REMOVAL_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
    ), keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ), judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
            AS kept_sha256
    FROM judged GROUP BY doc_id
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model fit on trusted documents."""
    trusted_ids = get_trusted_ids(read_table(spark, data_dir, "labels"))
    return score_quality(read_table(spark, data_dir, "documents"), trusted_ids)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_models(docs.where(~is_held_out), read_vocabulary())
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep, and the text hash."""
    docs = read_table(spark, data_dir, "documents")
    digests = select_id_and_text(deduplicate_by_id(docs)).selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256"
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


EXACT_DUPLICATE_GROUPS_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
