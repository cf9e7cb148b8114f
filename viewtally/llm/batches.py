"""Arrow and NumPy helpers for operators that run Python code on executors."""

from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Approximate number of bytes or ids a task processes at once, regardless of Spark's batch size.
SLICE_SIZE = 2 << 20
# Per-worker memory budget for the chunk cache.
CACHE_BYTES = 48 << 20


def derive_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the columns that ``compute`` derives from ``input_cols``.

    ``compute`` receives one Arrow array per input column, sliced to about ``slice_size`` bytes or
    ids in the first input column. It returns one array of the same length per field in ``output_ddl``.
    """
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(output_ddl)]
    )
    names = schema.names
    n_passthrough = len(passthrough_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                batch.column(n_passthrough), slice_size
            ):
                columns = batch.slice(start, end - start).columns
                yield pa.record_batch(
                    [*columns[:n_passthrough], *compute(*columns[n_passthrough:])],
                    names=names,
                )
            pa.default_memory_pool().release_unused()

    inputs = df.select(*passthrough_cols, *input_cols)
    return inputs.toDF(*[f"c{n}" for n in range(len(inputs.columns))]).mapInArrow(
        process_batches, schema
    )


def iter_slice_bounds(
    values: pa.Array, size: int = SLICE_SIZE
) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` row bounds of slices of about ``size`` bytes or ids each."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    return pairwise([*starts.tolist(), len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2 ** 64. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per segment of ``values``."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list array and their offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def dictionary_encode_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the non-empty strings in ``lists`` and return the dictionary, indices and offsets."""
    values, offsets = flatten_lists(lists)
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    encoded = values.filter(is_non_empty).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_non_empty)[offsets],
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and encode the words with :func:`dictionary_encode_lists`."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


class WorkerCache:
    """Calls ``build(*arguments)`` once per Python worker and caches the result across tasks.

    The result is stored in the worker's copy of a broadcast variable, which Spark releases when
    the worker is reused for another job.
    """

    def __init__(self, spark: SparkSession, build: Callable, *arguments: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class ChunkEncoder:
    """Encodes texts by splitting them into word-like chunks and encoding each distinct chunk once.

    ``split_table[a, b]`` indicates whether a text can be split between bytes ``a`` and ``b`` without
    changing its token ids. ``encode_chunk`` returns the token ids of one chunk.

    Chunks are cached in flat arrays, which use about a quarter of the memory of a dict.
    """

    def __init__(
        self, split_table: np.ndarray, encode_chunk: Callable[[str], list[int]]
    ):
        self._cuts = np.ascontiguousarray(split_table.T).ravel()
        self._encode_chunk = encode_chunk
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        data, offsets = flatten_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_start[1:-1] = self._cuts.take(
                np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            )
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        chunks = binary_array(data, starts).dictionary_encode()
        packed_ids, byte_offsets = flatten_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed_ids.view(np.int32),
            byte_offsets[np.searchsorted(starts, offsets)] // 4,
        )

    def _forget(self) -> None:
        """Reset the cache to only the empty chunk. ``_places`` maps the sorted ``_hashes`` to cache entries."""
        self._chunks = self._ids = pa.array([b""], pa.binary())
        self._hashes, self._places = np.array([hash(b"")], np.int64), np.zeros(
            1, np.int32
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        if (
            sum(
                arr.nbytes
                for arr in (self._chunks, self._ids, self._hashes, self._places)
            )
            > CACHE_BYTES
        ):
            self._forget()
        chunk_bytes = to_bytes_list(chunks)
        hashes = np.fromiter(map(hash, chunk_bytes), np.int64, len(chunk_bytes))
        cache_indices = self._places.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        misses = np.flatnonzero(
            pc.not_equal(self._chunks.take(cache_indices), chunks).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            ids = [
                array("i", self._encode_chunk(chunk_bytes[index].decode())).tobytes()
                for index in misses.tolist()
            ]
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
            self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.binary())])
            misses = misses[np.argsort(hashes[misses])]
            insert_positions = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
            self._places = np.insert(
                self._places, insert_positions, cache_indices[misses]
            )
        return self._ids.take(cache_indices).cast(pa.large_binary())
