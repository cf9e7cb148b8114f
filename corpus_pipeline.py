"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Filter stages return retained rows unchanged, including any extra columns, and every stage accepts
empty input. The first stage drops null and empty texts, and the third drops duplicate rows. Rows
with a null ID are evaluated on their text alone.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewtally.llm.corpus import read_table, make_scratch_path, get_tokenizer_path
from viewtally.llm.decontamination import drop_contaminated
from viewtally.llm.near_duplicates import drop_near_duplicates
from viewtally.llm.quality_classifier import drop_low_quality
from viewtally.llm.quality_rules import drop_rule_failures
from viewtally.llm.queries import PIECE_MODEL, quality_model
from viewtally.llm.sentence_pieces import encode_pieces
from viewtally.session import configure_session
from viewtally.sources.folders import CommitFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds calibrated on their labels."""
    return drop_rule_failures(docs, read_table(spark, sf_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts.

    The model is trained on the unfiltered table because the rules leave too few low-quality examples.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by 80% five-word shingle overlap."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in ``work_dir``.

    ``work_dir`` defaults to a new subdirectory of the shared directory. Pass the ``work_dir`` of an
    interrupted run to resume after its last committed stage; the input tables must be unchanged.
    """
    commit_folder = CommitFolder(
        spark, work_dir or make_scratch_path(spark, "corpus-pipeline")
    )
    checkpoints = {
        checkpoint.partition(".")[0]: checkpoint
        for checkpoint in commit_folder.committed()
    }
    if any(
        commit_folder.note(checkpoint) != sf_dir for checkpoint in checkpoints.values()
    ):
        raise ValueError(f"{work_dir} holds a run over other tables than {sf_dir}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in checkpoints:
            checkpoints[name] = f"{name}.{uuid.uuid4().hex}"
            commit_folder.commit(
                checkpoints[name], stage(spark, docs, sf_dir), note=sf_dir
            )
        docs = spark.read.parquet(f"{commit_folder.path}/{checkpoints[name]}")
    return docs
