import hashlib
from collections import Counter

import corpus_pipeline
from sparkworks.llm.queries import read_table
from sparkworks.llm.tables import store
from tests.llm.support import (
    documents,
    get_shingles,
    get_expected_cluster_ids,
    with_clashing_columns,
)


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, data_dir, sample_documents):
    trusted_labels = (
        read_table(spark, data_dir, "labels").where("quality = 1").collect()
    )
    clean_rows = [
        row
        for row in sample_documents
        if row.doc_id in {label.doc_id for label in trusted_labels}
    ]
    _, text, lang, source, _ = max(clean_rows, key=lambda row: len(row.text))
    long_text = "\n".join(row.text for row in clean_rows if row.lang == lang) * 5
    extra_texts = {
        -1: text,
        -2: None,
        -3: "",
        -4: "buy " * 300,
        -5: long_text,
        10**6: f"{text} more",
    }
    rows = [
        *sample_documents,
        *((i, text, lang, source) for i, text in extra_texts.items()),
    ]
    rows += [clean_rows[0], (None, text), (-6, "neither language nor source")]
    docs_df = with_clashing_columns(documents(spark, rows))

    *stage_dfs, tokens_df = iter_stage_outputs(spark, docs_df, data_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    assert len(filtered) == len(dict(filtered))
    assert {-1, -5, -6, 10**6, *(row.doc_id for row in clean_rows)} <= dict(
        filtered
    ).keys()
    assert not {-2, -3, -4, None} & dict(filtered).keys()
    assert sorted(exact_deduped) == sorted(
        (i, t) for t, i in {t: i for i, t in sorted(filtered)}.items()
    )
    cluster_ids = get_expected_cluster_ids(
        {doc_id: get_shingles(text, 5) for doc_id, text in exact_deduped}
    )
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        set(cluster_ids.values())
    )
    assert 10**6 in dict(exact_deduped).keys() - dict(near_deduped).keys()
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2, 3}
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    ]
    assert sorted(tokens_df.select("doc_id", "decoded_sha256").collect()) == sorted(
        expected
    )


def test_pipeline_tokens_decode_to_original_text(spark, data_dir, sample_texts):
    results = corpus_pipeline.run(spark, data_dir).collect()
    assert len(results) > len(sample_texts) / 2
    for row in results:
        assert row.n_tokens == len(row.token_ids) > 0
        assert (
            row.decoded_sha256
            == hashlib.sha256(sample_texts[row.doc_id].encode()).hexdigest()
        )


def test_empty_input(spark, data_dir):
    outputs = iter_stage_outputs(spark, documents(spark, []), data_dir)
    assert [df.count() for df in outputs] == [0] * 5
