"""Tests for the corpus processing CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import reverse

from tests.llm.texts import to_sorted_tuples
from viewtally.llm.cli import main
from viewtally.llm.corpus import read_table, get_tokenizer_path
from viewtally.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    model_from_table,
)
from viewtally.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from viewtally.llm.token_files import read_token_files


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_command(command, *args):
        input_paths = {
            name: f"{small_dir}/{name}.parquet"
            for name in ("documents", "labels", "benchmark", "conversations")
        }
        input_paths |= {
            name: get_tokenizer_path(name) for name in (PIECE_MODEL, WORD_TOKENIZER)
        }
        main(
            [
                command,
                *[input_paths.get(arg, arg) for arg in args],
                f"{tmp_path}/{command}",
            ]
        )
        return f"{tmp_path}/{command}"

    return run_command


@pytest.fixture
def docs(spark, small_dir):
    return read_table(spark, small_dir, "documents")


def test_saved_classifier_matches_in_memory_model(spark, small_dir, docs, run):
    model_path = run("fit-quality", "documents", "labels")
    retained_rows = to_sorted_tuples(
        spark.read.parquet(
            run("filter-quality", "documents", model_path, "--threshold", "0.5")
        )
    )
    fitted_model = fit_quality_model(docs, read_table(spark, small_dir, "labels"))
    assert retained_rows == to_sorted_tuples(drop_low_quality(docs, fitted_model, 0.5))
    assert 0 < len(retained_rows) < docs.count()
    with pytest.raises(ValueError, match="other statistics"):
        model_from_table(
            spark.read.parquet(model_path).withColumn(
                "statistics", reverse("statistics")
            )
        )


@pytest.mark.parametrize(
    "line",
    [
        "filter-rules documents labels --stratum source",
        "deduplicate documents --shingle-words 3",
        "decontaminate documents benchmark",
    ],
)
def test_filter_writes_subset_of_input_rows(spark, docs, run, line):
    assert (
        set()
        < set(to_sorted_tuples(spark.read.parquet(run(*line.split()))))
        < set(to_sorted_tuples(docs))
    )


@pytest.mark.parametrize(
    "line",
    [
        "scan-licenses documents",
        f"count-tokens documents {PIECE_MODEL}",
        "shard documents 3 --seed 7",
    ],
)
def test_writes_one_row_per_document(docs, run, line):
    assert pq.read_table(run(*line.split())).num_rows == docs.count()


def test_token_ids_and_chats_can_be_read_back(spark, small_dir, docs, run):
    decoded_path = run(
        "decode-pieces", run("encode-pieces", "documents", PIECE_MODEL), PIECE_MODEL
    )
    assert to_sorted_tuples(spark.read.parquet(decoded_path)) == to_sorted_tuples(
        docs.select("doc_id", "text")
    )
    assert (
        read_token_files(
            spark, run("write-tokens", "documents", WORD_TOKENIZER, "1")
        ).count()
        == docs.count()
    )
    turn_counts = pq.read_table(run("format-chats", "conversations"))[
        "n_turns"
    ].to_pylist()
    assert sum(turn_counts) == read_table(spark, small_dir, "conversations").count()


def test_does_not_overwrite_existing_output(run):
    run("count-tokens", "documents", PIECE_MODEL)
    with pytest.raises(AnalysisException, match="already exists"):
        run("count-tokens", "documents", PIECE_MODEL)
