"""Tests for the per-worker cache of encoded chunks."""

import tracemalloc

import numpy as np
import pyarrow as pa

from viewtally.llm import batches


def make_byte_encoder():
    boundary_mask = np.zeros((256, 256), bool)
    boundary_mask[:, ord(" ")] = True
    return batches.ChunkEncoder(boundary_mask, lambda chunk: list(chunk.encode()))


def test_cached_chunks_have_low_memory_overhead():
    encoder = make_byte_encoder()
    texts = pa.array([f" {i}" for i in range(50_000)])
    encoder.encode(texts[:1])
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(texts)
    python_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - baseline_arrow_bytes < 70 * len(
        texts
    )


def test_encoding_handles_hash_collisions_and_full_cache(monkeypatch):
    monkeypatch.setattr(batches, "hash", len, raising=False)
    monkeypatch.setattr(batches, "CACHE_BYTES", 2000)
    encoder = make_byte_encoder()
    for start in range(0, 200, 10):
        text = " ".join(map(str, range(start, start + 30)))
        assert bytes(encoder.encode(pa.array([text, ""]))[0].tolist()).decode() == text
