"""Tests for decontamination using injected benchmark items and a brute-force reference search."""

import itertools
import math
import random
from collections import Counter

import pytest

from tests.llm.texts import (
    make_documents_df,
    to_sorted_tuples,
    generate_words,
    make_edge_case_rows,
    generate_text,
    table,
)
from viewtally.llm.decontamination import (
    LeakSearchConfig,
    prepare_benchmark_items,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    partition_anchor_index,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def make_shingles(words, width):
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def compute_shingle_weights(items, config):
    """Yield each item's shingle weights at full width and at the largest width that tolerates any single edit."""
    for item_id, item in enumerate(items):
        max_width = min(len(item), config.shingle_words)
        for width in [max_width, *range(max_width - 1, 1, -1)]:
            counts = Counter(
                shingle
                for other_item in items
                for shingle in set(make_shingles(other_item, width))
            )
            weights = {
                shingle: math.log1p(len(items) / counts[shingle])
                for shingle in make_shingles(item, width)
            }
            values = list(weights.values())
            max_lost_weight = max(
                sum(values[pos : pos + width]) for pos in range(len(values))
            )
            tolerates_edit = (
                round(1 - max_lost_weight / sum(values), 9) >= config.threshold
            )
            if tolerates_edit or width == max_width:
                yield item_id, width, weights
            if tolerates_edit:
                break


def find_leaks_brute_force(texts, items, config):
    """Return the similarity and starting word offset of the best match for each matching text-item pair."""
    leaks = {}
    for item_id, width, weights in compute_shingle_weights(items, config):
        for doc_id, text in enumerate(texts):
            shared_shingles = [
                (pos, shingle)
                for pos, shingle in enumerate(make_shingles(text, width))
                if shingle in weights
            ]
            for start in range(len(text)):
                end = start + len(items[item_id]) + 2 * config.slack_words
                passage_shingles = {
                    pos: shingle
                    for pos, shingle in shared_shingles
                    if start <= pos <= end - width
                }
                similarity = round(
                    sum(map(weights.get, set(passage_shingles.values())))
                    / sum(weights.values()),
                    9,
                )
                if passage_shingles and similarity >= config.threshold:
                    leaks.setdefault((doc_id, item_id), []).append(
                        (similarity, min(passage_shingles))
                    )
    return {
        pair: max(matches, key=lambda match: (match[0], -match[1]))
        for pair, matches in leaks.items()
    }


def collect_leaks(spark, texts, items, config):
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    leaks_df = find_leaks(
        docs_df,
        table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
        config,
    )
    return {
        (row.doc_id, row.item_id): (row.similarity, row.first_word)
        for row in leaks_df.collect()
    }


def test_finds_copies_across_lengths_and_offsets(spark):
    rng = random.Random(6)
    lengths = [1, 2, 3, 6, 7, 14, 15, 23, 30, 31, 47, 62, 63, 126, 300]
    items = [
        (n, " ".join(f"{word}{n}" for word in generate_words(rng, n))) for n in lengths
    ]
    injected_items = [
        (item_id, text, offset) for item_id, text in items for offset in range(17)
    ]
    rows = [
        (
            n,
            f"{generate_text(rng, offset)} {text.upper().replace(' ', ', ')}. {generate_text(rng, n % 3)}",
        )
        for n, (_, text, offset) in enumerate(injected_items)
    ]
    benchmark_df = table(
        spark, [*items, items[4], (None, None), (0, " ... ")], BENCHMARK_SCHEMA
    )
    leaks_df = find_leaks(
        make_documents_df(spark, [*rows, rows[0], *make_edge_case_rows()]), benchmark_df
    )
    expected = [
        (n, item_id, 1.0, offset)
        for n, (item_id, _, offset) in enumerate(injected_items)
    ]
    assert to_sorted_tuples(leaks_df) == to_sorted_tuples(expected)


def test_recall_is_high_for_single_word_edits(spark):
    rng = random.Random(9)
    items = [generate_words(rng, length) for length in range(30, 60)]
    rows = []
    for words, (n_added, n_removed) in itertools.product(
        items * 3, [(1, 1), (1, 0), (0, 1)]
    ):
        pos = rng.randrange(len(words))
        edited = " ".join(
            words[:pos] + ["changed"] * n_added + words[pos + n_removed :]
        )
        rows.append(
            (
                len(rows),
                f"{generate_text(rng, rng.randint(10, 30))} {edited} {generate_text(rng, 10)}",
            )
        )
    benchmark_df = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    assert find_leaks(
        make_documents_df(spark, rows), benchmark_df
    ).count() >= 0.97 * len(rows)


def test_short_items_match_after_any_single_word_edit_but_not_reordering(spark):
    rng = random.Random(11)
    # The shared prefix makes the shingle weights non-uniform.
    items = [generate_words(rng, length) for length in range(11, 30)]
    items += [
        ["which", "of", "these", "is", "true", *generate_words(rng, length)]
        for length in (12, 18, 24)
    ]
    variants = [
        (item_id, words[:pos] + ["changed"] * n_added + words[pos + n_removed :])
        for item_id, words in enumerate(items)
        for pos in range(len(words))
        for n_added, n_removed in [(1, 1), (1, 0), (0, 1)]
    ]
    items += [generate_words(rng, length) for length in range(2, 11)]
    texts = [
        generate_words(rng, n % 8) + variant + generate_words(rng, n % 3)
        for n, (_, variant) in enumerate(variants)
    ]
    texts += [words[::-1] for words in items] + [
        words[: len(words) // 2] for words in items
    ]
    assert set(collect_leaks(spark, texts, items, LeakSearchConfig())) == {
        (n, item_id) for n, (item_id, _) in enumerate(variants)
    }


def test_finds_edited_or_truncated_copies_meeting_threshold_at_every_offset(spark):
    rng = random.Random(10)
    items = [
        generate_words(rng, length) for length in (15, 24, 31, 40, 47, 59, 63, 130)
    ]
    texts = []
    for words, offset in itertools.product(items, range(16)):
        n_trimmed = (len(words) - 4) // 5
        variants = [words[n_trimmed:], words[:-n_trimmed], words[n_trimmed + 1 :]]
        for n_added, n_removed in [(2, 0), (4, 0), (8, 0), (2, 2), (4, 4), (0, 3)]:
            pos = rng.randrange(len(words))
            variants.append(
                words[:pos] + generate_words(rng, n_added) + words[pos + n_removed :]
            )
        texts += [
            generate_words(rng, offset) + variant + generate_words(rng, offset % 3)
            for variant in variants
        ]
    expected = find_leaks_brute_force(texts, items, LeakSearchConfig())
    assert len(texts) / 2 < len(expected) < len(texts)
    assert collect_leaks(spark, texts, items, LeakSearchConfig()) == expected


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(threshold=0, slack_words=0, index_rows=50),
        LeakSearchConfig(threshold=0.4),
    ],
)
def test_search_matches_brute_force_on_repetitive_text(spark, search):
    rng = random.Random(7)
    # A small vocabulary makes shingles repeat within a passage and across items.
    vocabulary = generate_words(rng, 3)
    items = [rng.choices(vocabulary, k=length) for length in (2, 5, 9, 19, 19, 40)]
    texts = [rng.choices(vocabulary, k=length) for length in (1, 4, 20, 50, 300, 2000)]
    expected = find_leaks_brute_force(texts, items, search)
    assert len(expected) > len(items)
    assert collect_leaks(spark, texts, items, search) == expected


def test_index_partitions_stay_within_capacity_for_single_long_item(spark):
    # A threshold of 0 makes every shingle an anchor, giving the largest possible index for an item.
    items = prepare_benchmark_items(
        table(spark, [(1, generate_text(random.Random(3), 3095))], BENCHMARK_SCHEMA),
        LeakSearchConfig(threshold=0),
    )
    offsets = [
        [row.offset for row in partition_df.collect()]
        for partition_df in partition_anchor_index(items, capacity=1000)
    ]
    assert max(map(len, offsets)) <= 1000
    assert sorted(itertools.chain(*offsets)) == list(range(3091))


def test_verification_weights_shingles_and_rejects_false_positives(spark):
    rng = random.Random(8)
    # Without weighting, this instruction alone would match every item that starts with it.
    instruction = generate_words(rng, 30)
    items = [instruction + generate_words(rng, 6) for _ in range(40)] + [
        generate_words(rng, 60)
    ]
    edited = items[-1][:30] + ["changed"] + items[-1][31:]
    shuffled = rng.sample(items[-1][:48], 48)
    rows = [
        (1, " ".join(instruction + ["other"] * 9)),
        (2, " ".join(edited)),
        (3, " ".join(shuffled)),
    ]
    rows += [(None, " ".join(items[0])), (None, "clean"), (2, "clean"), (4, None)]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)

    flags = flag_contaminated(docs_df, benchmark_df).collect()
    assert Counter(row.doc_id for row in flags) == Counter(doc_id for doc_id, _ in rows)
    assert {row.doc_id: row.similarity for row in flags if row.contaminated} == {
        2: pytest.approx(51 / 56),
        None: 1,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text")) == to_sorted_tuples(
        set(rows) - {rows[1], rows[3]}
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "some text")], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    flags_df = flag_contaminated(
        make_documents_df(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert to_sorted_tuples(flags_df) == [(1, False, 0, 0.0)] * len(rows)
