"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import make_documents_df, to_sorted_tuples, make_edge_case_rows
from viewtally.llm.licenses import PHRASES, scan_licenses
from viewtally.llm.queries import license_labels


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def get_bigrams(text):
    words = extract_words(text)
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("percent", [50, 85])
def test_scan_finds_all_blocks_meeting_threshold(spark, percent):
    rng = random.Random(9)

    def random_text(size):
        return " ".join(rng.choices("abcde", weights=[8, 4, 2, 1, 1], k=size))

    templates = [(f"t{n}", random_text(rng.randint(1, 14))) for n in range(20)]
    rows = [
        (n, "\n \n".join(random_text(rng.randrange(25)) for _ in range(3)))
        for n in range(80)
    ] + make_edge_case_rows()
    expected = [
        (
            doc_id,
            len(extract_words(text)),
            block_index,
            label,
            len(get_bigrams(block) & get_bigrams(template))
            / len(get_bigrams(template)),
        )
        for doc_id, text in rows
        for block_index, block in enumerate(re.split(r"\n\s*\n", text or ""))
        for label, template in templates
        if get_bigrams(template)
        and 100 * len(get_bigrams(block) & get_bigrams(template))
        >= percent * len(get_bigrams(template))
    ]
    scanned = scan_licenses(
        make_documents_df(spark, rows), templates, {}, percent / 100
    ).collect()
    assert len(scanned) == len(rows) and len(expected) > 100
    actual = [
        (row.doc_id, row.n_words, *match) for row in scanned for match in row.matches
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_labels_phrases_and_line_wrapped_notices(spark, small_dir, tmp_path):
    # Synthetic license notices, added to the sample corpus.
    notices = {
        -1: "cc cc by CC-BY-NC,\n\nmit\n\nLICENSE; submit license, MİT license, apache licensed",
        -2: "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this"
        " program and associated documentation files",
        -3: "under the terms of the GNU Lesser General Public License",
        -4: None,
    }
    sample = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    texts = notices | dict(zip(sample["doc_id"], sample["text"]))
    make_documents_df(spark, list(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = {row.doc_id: row for row in license_labels(spark, str(tmp_path)).collect()}
    for doc_id, text in texts.items():
        words = extract_words(text)
        labels_by_position = {
            start: label
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(labels_by_position.values())))
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert actual[doc_id][1:6] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            labels,
        )
    assert [actual[doc_id].labels for doc_id in notices] == [
        "cc-by,cc-by-nc,mit",
        "mit",
        "lgpl",
        "",
    ]
    assert [actual[doc_id].score for doc_id in notices] == [1, 17 / 19, 1, 0]


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    assert to_sorted_tuples(
        scan_licenses(make_documents_df(spark, [(1, "a b")]), [], {})
    ) == [(1, 2, [], [])]
