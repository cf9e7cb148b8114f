"""Predefined queries over the corpus operators, each taking a SparkSession and a data directory.

The directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Queries that write
files use a new subdirectory of the cluster's shared directory and report on the data read back from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
)

from viewtally.llm.boosting import Forest
from viewtally.llm.corpus import (
    read_table,
    make_scratch_path,
    get_tokenizer_path,
    text_or_empty,
)
from viewtally.llm.decontamination import flag_contaminated
from viewtally.llm.licenses import scan_licenses
from viewtally.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from viewtally.llm.quality_classifier import fit_quality_model, score_quality
from viewtally.llm.quality_rules import apply_quality_rules
from viewtally.llm.sentence_pieces import encode_pieces
from viewtally.llm.sharding import write_shards
from viewtally.llm.token_counts import count_tokens, read_word_pieces
from viewtally.llm.token_files import read_token_files, write_token_files

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(threshold=0.85, shingle_words=3)
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files and return each document's position and checksum."""
    path = make_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    stored_tokens = read_token_files(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier, holding out 20% of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out from training."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched WordPiece tokens in each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        read_word_pieces(get_tokenizer_path(PIECE_MODEL)),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and pass/fail result under rules calibrated per language."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 shards balanced by row count and return each document's position and checksum."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"),
        make_scratch_path(spark, "shards"),
        n_shards=16,
    )
    return shards.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and highest containment score.

    ``base_labels`` lists licenses mentioned by name; ``labels`` also includes matched license notices.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").cast("long").alias("first_word"),
        array_max("mentions.word").cast("long").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )
