"""Test near-duplicate grouping against brute force, and SuperMinHash against its definition."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    make_documents_df,
    to_sorted_tuples,
    generate_words,
    make_edge_case_rows,
    split_words,
)
from viewtally.llm import near_duplicates
from viewtally.llm.batches import lengths_to_offsets
from viewtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from viewtally.llm.superminhash import generate_random_values, compute_signatures


def find_groups_brute_force(rows, shingle_words, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    groups = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in groups.items()
    ]


def make_near_duplicate_corpus():
    """Build rows with borderline near-duplicates, a chain of edits, shared boilerplate and exact duplicates."""
    rng = random.Random(1)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(["this", "that"])
        return words

    base, boilerplate, chain = (generate_words(rng, 70) for _ in range(3))
    texts = [apply_random_edits(base, rng.randint(1, 3)) for _ in range(120)]
    texts += [boilerplate + generate_words(rng, rng.randint(5, 25)) for _ in range(60)]
    texts += [chain := apply_random_edits(chain, 1) for _ in range(30)]
    texts += [["Same", "Text"], ["same", "TEXT"]] * 20 + [[]] * 3
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts, -5)]


def test_groups_match_brute_force_with_small_tiles_and_tasks(spark):
    rows = make_near_duplicate_corpus()
    config = SimilarityConfig(0.85, 3, tile_shingles=1500, links_per_task=60)
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), config)
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(
        find_groups_brute_force(rows, 3, 85)
    )


def test_boilerplate_and_large_cluster_do_not_require_tiling(spark, monkeypatch):
    rng = random.Random(2)
    boilerplate = generate_words(rng, 60)
    base = generate_words(rng, 200)
    texts = [boilerplate + generate_words(rng, 20) for _ in range(150)]
    texts += [base[:i] + ["edit"] + base[i + 1 :] for i in range(150)]
    # Sharing 16 of 20 shingles is exactly at the Jaccard threshold; 15 of 19 is just below it.
    at_threshold = generate_words(rng, 24)
    below_threshold = generate_words(rng, 23)
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    *texts,
                    at_threshold,
                    at_threshold[:20],
                    below_threshold,
                    below_threshold[:19],
                ],
            )
        )
    )
    monkeypatch.delattr(near_duplicates, "_links_in_tiles")
    assert to_sorted_tuples(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == to_sorted_tuples(find_groups_brute_force(rows, 5, 80))


def test_keeps_edge_case_rows_and_treats_duplicate_ids_as_one_document(spark):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, [*rows, (3000, rows[7][1] + " more")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_row = min(row for row in rows if row[0] == 2001)
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(set(rows) - {dropped_row})


def test_no_documents(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_early_stopping_matches_full_permutation_minima():
    size, lengths = 24, [1, 0, 2, 7, 40, 300]
    elements = generate_random_values(np.arange(sum(lengths), dtype=np.uint64), 9)
    offsets = lengths_to_offsets(lengths)
    for start, end, signature in zip(
        offsets, offsets[1:], compute_signatures(elements, offsets, size)
    ):
        minima = [2**64 - 1] * size
        for i in range(start, end):
            permutation = list(range(size))
            for rank in range(size):
                high, low = divmod(
                    int(generate_random_values(elements[i : i + 1], rank)[0]), 2**32
                )
                swap_index = rank + high * (size - rank) // 2**32
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                minima[permutation[rank]] = min(
                    minima[permutation[rank]], rank * 2**32 + low
                )
        assert signature.tolist() == minima


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    size, trials = 64, 1500
    unions = np.random.default_rng(0).integers(0, 2**63, (trials, 30), np.uint64)
    offsets = np.arange(trials + 1) * 20
    left_signatures, right_signatures = (
        compute_signatures(subsets.ravel(), offsets, size)
        for subsets in (unions[:, :20], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.65 * (1 / 3) * (2 / 3) / size
