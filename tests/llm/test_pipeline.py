"""Stages of the corpus pipeline on rows whose ids are null or repeat; all texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING"


def text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))


def test_one_row_of_each_group_stays(spark):
    rows = [(1, text(1)), (1, text(1)), (None, text(2)), (None, text(2)), (None, text(3)), (4, text(3)), (5, text(4)), (5, text(5)), (2, text(5))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text(1)), (None, text(2)), (4, text(3)), (5, text(4)), (2, text(5))], key=str)


def test_only_rows_with_benchmark_texts_go(spark, tmp_path):
    spark.createDataFrame([(1, text(1))], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, text(1)), (None, text(2)), (3, text(1)), (3, text(3))]
    kept = corpus_pipeline.drop_benchmark_texts(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, text(2)), (3, text(3))], key=str)
