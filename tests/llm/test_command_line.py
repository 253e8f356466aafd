from sparkworks.llm.__main__ import main


def test_writes_named_query_to_parquet(spark, data_dir, sample_texts, tmp_path):
    main(["token_round_trip", data_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(sample_texts)
