"""Read and write token IDs compressed with a single corpus-wide Huffman code.

A token directory contains two Parquet datasets, so it works on any file system Spark can write to
and task retries leave no partial output:

* ``documents``: files in ascending ``doc_id`` order. Each row has a document's ``start`` offset in the
  global token stream, its ``n_tokens``, its encoded ``bits`` and its block bit offsets (``checkpoints``).
* ``code``: a single row with the code length of every token ID and the block size. It is written last.
"""

import re
import string
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from viewtally.llm.batches import (
    ChunkEncoder,
    WorkerCache,
    binary_array,
    derive_columns,
    list_array,
    lengths_to_offsets,
    flatten_bytes,
)
from viewtally.llm.corpus import (
    create_literal_df,
    make_scratch_path,
    get_max_partition_bytes,
    text_or_empty,
)
from viewtally.llm.huffman import HuffmanCode, compute_code_lengths
from viewtally.sources.folders import CommitFolder

# Large text slices have fewer distinct words per byte; small token ID slices fit in the CPU cache.
_TEXT_SLICE, _CODING_SLICE = 6 << 20, 192 << 10
# Covers every type of split boundary, to check whether a tokenizer encodes words independently.
_PROBE_TEXT = "It's a test,  of\ncuts:\n\n don't\tsplit...badly; e.g. U.S.A!?   (élan) 12.5 x#$ y%& z* \r\n"
# Latin, Greek and Cyrillic letters, except U+0130, whose lowercase form has a combining mark.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x530)]))
).replace("İ", "")
_PUNCTUATION = ".,!?;:#$%&*"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 128,
    ids_per_file: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new token directory at ``path``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Empty text produces only ``end_id``.
    All rows are written, including duplicates. Null document IDs sort first, and ties within a file
    are ordered by ``bits``. Rows of a document ID that spans several files are distributed evenly
    across them. Extra columns are ignored. File size defaults to roughly the session's input split size.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    staging = CommitFolder(spark, make_scratch_path(spark, "token-ids"))
    staging.commit(
        "plain",
        _tokenize_documents(docs, definition, end_id, id_dtype),
        compression="zstd",
    )
    tokens = spark.read.parquet(f"{staging.path}/plain")
    counts = _count_token_ids(tokens, vocab_size, id_dtype)
    code_lengths = compute_code_lengths(counts, max_code_bits)
    codec = WorkerCache(spark, HuffmanCode, code_lengths, block_ids)
    n_files = int(counts.sum()) // (ids_per_file or get_max_partition_bytes(spark)) + 1
    _encode_and_assign_files(tokens, id_dtype, codec, n_files).write.parquet(
        f"{path}/documents", compression="none"
    )
    header = create_literal_df(
        spark, [(code_lengths.tobytes(), block_ids)], "lengths binary, block_ids int"
    )
    header.write.parquet(f"{path}/code")
    staging.discard_if_own("plain")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a token directory and return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    header = spark.read.parquet(f"{path}/code").first()
    codec = WorkerCache(
        spark, HuffmanCode, np.frombuffer(header.lengths, np.uint8), header.block_ids
    )

    def decode(bits: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array) -> list:
        counts = n_tokens.to_numpy()
        ids = codec.get().decode(
            *flatten_bytes(bits), checkpoints.flatten().to_numpy(), counts
        )
        return [
            (binary_array if packed else list_array)(
                ids.view("<i4"), lengths_to_offsets(counts)
            )
        ]

    return derive_columns(
        spark.read.parquet(f"{path}/documents"),
        ["bits", "checkpoints", "n_tokens"],
        decode,
        "ids binary" if packed else "ids array<int>",
        ["doc_id", "start", "n_tokens"],
    )


def text_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder from a tokenizer's JSON definition.

    If the tokenizer drops whitespace and splits on punctuation, each distinct word is encoded only
    once and alphabetic words are passed directly to its model. Otherwise, texts are encoded whole.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    char_map = {ord(char): _preprocess_letter(tokenizer, char) for char in _LETTERS}
    match_word = re.compile(f" ?([{_LETTERS}]+)([{_PUNCTUATION}]{{0,4}})").fullmatch

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    encode_punctuation = cache(encode_text)

    def encode_word(chunk: str) -> list[int]:
        if match := match_word(chunk):
            return [
                token.id for token in tokenize(match[1].translate(char_map))
            ] + encode_punctuation(match[2])
        return encode_text(chunk)

    split_mask = np.zeros((256, 256), bool)
    split_mask[:, list(b" \n")] = split_mask[list(b"\n"), :] = True
    split_mask[
        np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
    ] = True
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, _LETTERS, _LETTERS[::-1], *_LETTERS, *added_tokens])
    word_encoder = ChunkEncoder(split_mask, encode_word)
    if word_encoder.encode(pa.array([probe]))[0].tolist() == encode_text(probe):
        return word_encoder
    return ChunkEncoder(np.zeros_like(split_mask), encode_text)


def _preprocess_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
    if tokenizer.normalizer is not None:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer is not None:
        letter = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
    return letter


def _tokenize_documents(
    docs: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    encoder = WorkerCache(docs.sparkSession, text_encoder, definition)

    def tokenize(texts: pa.Array) -> list:
        ids, offsets = encoder.get().encode(texts)
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return [
            np.diff(offsets) + 1,
            binary_array(terminated_ids, offsets + np.arange(len(offsets))),
        ]

    texts = make_valid_utf8(text_or_empty())
    tokens = derive_columns(
        docs, [texts], tokenize, "n_tokens long, ids binary", slice_size=_TEXT_SLICE
    )
    return tokens.withColumn("salt", F.hash(monotonically_increasing_id()))


def _count_token_ids(
    tokens: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count occurrences of each token ID in the corpus. Each task emits one partial histogram."""

    def compute_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = flatten_bytes(batch["ids"])[0].view(id_dtype)
            for start in range(0, len(ids), _CODING_SLICE):
                counts += np.bincount(
                    ids[start : start + _CODING_SLICE], minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokens.select("ids")
        .mapInArrow(compute_histogram, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_and_assign_files(
    tokens: DataFrame, id_dtype: np.dtype, codec: WorkerCache, n_files: int
) -> DataFrame:
    """Encode documents, range-partition them into files by ``doc_id``, and add ``start`` offsets.

    Range bounds and token totals use only the narrow columns, so tokens are shuffled only in encoded form.
    """
    probabilities = np.arange(n_files) / n_files
    range_key = coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("place")
    quantiles = tokens.select(range_key).approxQuantile(
        "place", probabilities.tolist(), 0.1 / n_files
    )
    bounds = np.array(
        [min(int(quantile), 2**63 - 1) for quantile in quantiles[1:]], np.int64
    )

    def assign_files(range_keys: pa.Array, salts: pa.Array) -> pa.Array:
        left, right = (
            np.searchsorted(bounds, range_keys.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(
            left + salts.to_numpy() % np.maximum(right - left, 1), pa.int32()
        )

    def encode(packed: pa.Array, range_keys: pa.Array, salts: pa.Array) -> list:
        data, offsets = flatten_bytes(packed)
        bits, ends, checkpoints, block_offsets = codec.get().encode(
            data.view(id_dtype), offsets // id_dtype.itemsize
        )
        return [
            assign_files(range_keys, salts),
            list_array(checkpoints, block_offsets),
            binary_array(bits, ends),
        ]

    # One row per file.
    file_offsets = (
        tokens.select(
            arrow_udf(assign_files, "int")(range_key, "salt").alias("file"), "n_tokens"
        )
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("size"))
        .select("file", expr("sum(size) OVER (ORDER BY file) - size AS earlier"))
    )
    running_window = (
        Window.partitionBy("file")
        .orderBy("doc_id", "bits")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    schema = "file int, checkpoints array<long>, bits binary"
    return (
        derive_columns(
            tokens,
            ["ids", range_key, "salt"],
            encode,
            schema,
            ["doc_id", "n_tokens"],
            _CODING_SLICE,
        )
        .join(broadcast(file_offsets), "file", "left")
        .repartitionById(len(bounds) + 1, "file")
        .withColumn(
            "start",
            col("earlier") + F.sum("n_tokens").over(running_window) - col("n_tokens"),
        )
        .sortWithinPartitions("file", "doc_id", "bits")
        .select("doc_id", "start", "n_tokens", "checkpoints", "bits")
    )
