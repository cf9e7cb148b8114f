"""Test that each corpus pipeline stage drops the bad documents it targets and keeps clean ones."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import make_documents_df, split_words
from viewtally.llm.corpus import read_table


def test_each_stage_drops_only_its_target_documents(spark, medium_dir, tmp_path):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    texts = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    high_quality_words = [
        word
        for label in labels
        if label["quality"]
        for word in split_words(texts[label["doc_id"]])
    ]
    benchmark_text = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    rng = random.Random(11)
    clean_texts = [
        "\n".join(" ".join(rng.sample(high_quality_words, 50)) for _ in range(6))
        for _ in range(5)
    ]
    # Negative ids have no labels, so the all-caps document passes the quality rules.
    rows = [
        (-10, clean_texts[0]),
        (-10, clean_texts[0]),
        (-9, clean_texts[1]),
        (None, clean_texts[2]),
        (-1, None),
        (-2, "spam " * 99),
    ]
    rows += [
        (-3, clean_texts[3].upper().replace(" ", "!! ")),
        (-4, f"{clean_texts[1]} more"),
        (-5, f"{clean_texts[4]} {benchmark_text}"),
    ]

    docs_df = input_df = make_documents_df(spark, rows, ", lang string")
    removed_ids = []
    remaining_ids = {doc_id for doc_id, _ in rows}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, medium_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids.append(
            remaining_ids - (remaining_ids := {row.doc_id for row in docs_df.collect()})
        )
    assert removed_ids == [{-1, -2}, {-3}, {-4}, {-5}, set()]
    assert docs_df.filter("round_trip AND n_tokens = size(ids)").count() == 3


def test_empty_corpus_passes_all_stages(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded_df.columns, encoded_df.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        0,
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    conditions = iter(
        ["doc_id < 50", "assert_true(doc_id < 40, 'stopped') IS NULL", "doc_id >= 45"]
    )

    def filter_stage(spark, docs_df, sf_dir):
        return docs_df.filter(next(conditions))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_stage), ("second", filter_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
        assert sorted(row.doc_id for row in result_df.collect()) == [45, 46, 47, 48, 49]
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
