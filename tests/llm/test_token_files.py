"""Test token files against the tokenizers library, and Huffman coding against exhaustive search."""

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import make_documents_df, to_sorted_tuples, make_edge_case_rows
from viewtally.llm.batches import lengths_to_offsets
from viewtally.llm.corpus import get_tokenizer_path
from viewtally.llm.huffman import HuffmanCode, compute_code_lengths
from viewtally.llm.queries import WORD_TOKENIZER, token_file_digests
from viewtally.llm.token_files import read_token_files, text_encoder, write_token_files


def encode_with_reference(tokenizer_name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, lengths)
        for lengths in candidates
        if sum(0.5**bits for bits in lengths) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert (np.dot(counts, lengths), (0.5**lengths).sum()) == (min_cost, 1)
    assert lengths.max() <= max_bits


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_ids=2)
    data, _, checkpoints, _ = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert (
        "".join(f"{byte:08b}" for byte in data) == "0" + "10" + "110" + "111" + "0" * 7
    )
    assert checkpoints.tolist() == [0, 3]


def test_blocks_decode_independently():
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 24), block_ids=7)
    ids = np.random.default_rng(0).integers(0, 40, 150)
    counts = np.array([100, 0, 1, 49])
    data, byte_offsets, checkpoints, _ = code.encode(ids, lengths_to_offsets(counts))
    assert code.decode(data, byte_offsets, checkpoints, counts).tolist() == ids.tolist()
    assert (
        code.decode(data, byte_offsets, checkpoints[5:6], np.array([7])).tolist()
        == ids[35:42].tolist()
    )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    encoder = text_encoder(tokenizer.to_str())
    fragments = st.sampled_from([*"aZsé1 \n\t.,!'#|<Σİ̸́ 🙂", "'re", "<|endoftext|>"])

    @settings(deadline=None, max_examples=500)
    @given(st.lists(fragments, max_size=20).map("".join))
    def assert_ids_match(text):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_ids_match()


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_through_sorted_files(spark, tmp_path, name, end_id):
    rows = make_edge_case_rows()[::-1]
    write_token_files(
        make_documents_df(spark, rows),
        f"{tmp_path}/ids",
        get_tokenizer_path(name),
        end_id,
        ids_per_file=10_000,
    )
    stored_df = read_token_files(spark, f"{tmp_path}/ids").select("doc_id", "ids")
    expected_ids = encode_with_reference(name, [text or "" for _, text in rows])
    assert to_sorted_tuples(stored_df) == to_sorted_tuples(
        (row[0], token_ids + [end_id]) for row, token_ids in zip(rows, expected_ids)
    )

    files = sorted(tmp_path.glob("ids/documents/*.parquet"))
    on_disk = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    assert len(files) > 2
    assert on_disk["doc_id"] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert on_disk["start"] == [0, *accumulate(on_disk["n_tokens"][:-1])]


def test_skewed_and_null_doc_ids_are_split_across_files(spark, tmp_path):
    doc_ids = [None] * 400 + [7] * 400 + list(range(8, 400)) + [2**63 - 2, 2**63 - 1]
    docs_df = make_documents_df(
        spark, [(doc_id, "one") for doc_id in reversed(doc_ids)]
    )
    write_token_files(
        docs_df,
        f"{tmp_path}/ids",
        get_tokenizer_path(WORD_TOKENIZER),
        1,
        ids_per_file=200,
    )
    file_tables = list(
        map(pq.read_table, sorted(tmp_path.glob("ids/documents/*.parquet")))
    )
    on_disk = pa.concat_tables(file_tables).to_pydict()
    assert max(map(len, file_tables)) < 200
    assert (on_disk["doc_id"], on_disk["start"]) == (
        doc_ids,
        list(range(0, 2 * len(doc_ids), 2)),
    )


@pytest.mark.parametrize("rows", [[], [(5, None)]])
def test_no_documents_or_no_words(spark, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows),
        f"{tmp_path}/ids",
        get_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    assert to_sorted_tuples(read_token_files(spark, f"{tmp_path}/ids")) == [
        (5, 0, 1, [1])
    ] * len(rows)


def test_sample_corpus_digests_match_reference(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    ids = [
        np.array(token_ids + [1], "<u4")
        for token_ids in encode_with_reference(WORD_TOKENIZER, docs["text"])
    ]
    expected = zip(
        docs["doc_id"],
        [0, *accumulate(map(len, ids))],
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert to_sorted_tuples(token_file_digests(spark, small_dir)) == to_sorted_tuples(
        expected
    )
