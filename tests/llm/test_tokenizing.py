"""Test piece ids and token counts against reference tokenizer libraries and brute force."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from tests.llm.texts import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    table,
    split_words,
)
from viewtally.llm.corpus import get_tokenizer_path
from viewtally.llm.queries import PIECE_MODEL
from viewtally.llm.sentence_pieces import (
    PieceAutomaton,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from viewtally.llm.token_counts import PieceCounter, count_tokens, read_word_pieces


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def rows(small_dir):
    sample = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return [*zip(sample["doc_id"], sample["text"]), *make_edge_case_rows()]


def test_ids_match_sentencepiece_and_round_trip(spark, rows, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_pieces(make_documents_df(spark, rows), model_path)
    expected_ids = [reference.encode(text or "") for _, text in rows]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        (row[0], token_ids, len(token_ids), True)
        for row, token_ids in zip(rows, expected_ids)
    )
    assert to_sorted_tuples(decode_pieces(encoded_df, model_path)) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_ids_match_sentencepiece_for_arbitrary_text(model_path):
    model = PieceModel(Path(model_path).read_bytes())
    reference = SentencePieceProcessor(model_file=model_path)

    @settings(deadline=None, max_examples=600)
    @given(
        st.text(max_size=30)
        | st.text(" ▁aeinst-=.\n", max_size=60)
        | st.text(" -", max_size=80)
    )
    def assert_ids_match(text):
        assert model.encode(pa.array([text]))[0].tolist() == reference.encode(text)

    assert_ids_match()


def test_unigram_model_segments_by_score(model_path):
    # Appended protobuf fields override earlier ones, giving a unigram model that adds no leading space.
    serialized = Path(model_path).read_bytes() + bytes(
        [0x12, 2, 0x18, 1, 0x1A, 2, 0x18, 0]
    )
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    for text in ["internationalization", "the quick brown fox", "naïve🙂"]:
        ids, offsets = model.encode(pa.array([text]))
        assert ids.tolist() == reference.encode(text)
        assert model.decode(ids, offsets).to_pylist() == [text.encode()]


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=9),
)
def test_segmentation_maximizes_score(longer_pieces, text):
    scores = {"a": -4, "b": -5, **longer_pieces}

    def compute_best_score(suffix):
        return max(
            (
                scores[p] + compute_best_score(suffix[len(p) :])
                for p in scores
                if suffix.startswith(p)
            ),
            default=0,
        )

    pieces = PieceAutomaton(scores, by_merges=False).segment(text)
    assert ("".join(pieces), sum(map(scores.get, pieces))) == (
        text,
        compute_best_score(text),
    )


def test_flags_lossy_encoding_and_decodes_invalid_ids(spark, model_path):
    assert (
        not encode_pieces(make_documents_df(spark, [(1, "a▁b")]), model_path)
        .first()
        .round_trip
    )
    id_rows = [(1, None), (2, [1, 2]), (3, [None, 10**6]), (4, [3 + 0xFF])]
    decoded_df = decode_pieces(
        table(spark, id_rows, "doc_id long, ids array<int>").coalesce(1), model_path
    )
    assert to_sorted_tuples(decoded_df) == [(1, ""), (2, ""), (3, "⁇  ⁇ "), (4, "�")]


def make_word_piece_model(vocabulary):
    ids = {piece: piece_id for piece_id, piece in enumerate(["[UNK]", *vocabulary])}
    return WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)


def test_token_counts_match_wordpiece(spark, rows, model_path):
    vocabulary = read_word_pieces(model_path)
    reference = make_word_piece_model(vocabulary)
    expected = []
    for doc_id, text in rows:
        ids = [
            token.id for word in split_words(text) for token in reference.tokenize(word)
        ]
        expected.append((doc_id, len(split_words(text)), len(ids), ids.count(0)))
    assert any(n_unknown for *_, n_unknown in expected)
    assert to_sorted_tuples(
        count_tokens(make_documents_df(spark, rows), vocabulary)
    ) == to_sorted_tuples(expected)


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex("(##)?[ab#]{1,4}", fullmatch=True), max_size=14),
    st.text("ab#", min_size=1, max_size=9),
)
def test_token_counts_match_wordpiece_for_arbitrary_vocabulary(vocabulary, word):
    ids = [token.id for token in make_word_piece_model(vocabulary).tokenize(word)]
    assert PieceCounter(vocabulary).count(word) == (0 if ids == [0] else len(ids))


def test_no_documents(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model_path), model_path
        ).count()
        == 0
    )
    assert count_tokens(make_documents_df(spark, []), ["a"]).count() == 0
