"""Near-duplicate detection using SetSketch registers, verified against full shingle sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.linking import link_similar_texts
from sparkworks.llm.sketches import SetSketch, SimilarityConfig
from sparkworks.llm.tables import (
    SkewAwareAggregate,
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sketch: SetSketch = SetSketch(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, component_size)`` for every document.

    Documents are linked if their shingle sets, after ASCII lowercasing, meet the similarity
    threshold. Each connected component is identified by its smallest id, and that document is kept.

    Text shorter than the shingle size forms one shingle. Text that is null or has no words has no
    shingles and is never linked. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    texts = select_id_and_text(deduplicate_by_id(docs)).toDF("id", "text")
    labelled = link_similar_texts(texts, sketch, similarity)
    components = labelled.groupBy("label").agg(
        F.min("id").alias("smallest"), F.count("*").alias("members")
    )
    with_components = SkewAwareAggregate.of(components.where("members > 1")).join(
        labelled, spread_by="id", how="left"
    )
    return with_components.selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(smallest, id) AS component_id",
        "id = coalesce(smallest, id) AS kept",
        "coalesce(members, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).where("NOT kept")
    )
