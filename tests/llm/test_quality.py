"""Test the quality rules against a Python reference, and the classifier on held-out labels."""

import random
import re
from collections import Counter
from itertools import accumulate, takewhile
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    make_documents_df,
    to_sorted_tuples,
    generate_words,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)
from viewtally.llm import quality_classifier
from viewtally.llm.boosting import BoostingParams, fit_forest
from viewtally.llm.corpus import read_table
from viewtally.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from viewtally.llm.quality_rules import (
    allowed_failures,
    apply_quality_rules,
    drop_rule_failures,
)
from viewtally.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_only_base_rules_apply_without_labels(spark):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "<c> ", "d\n", "\n", " \n"], k=rng.randrange(80))
        )
        for _ in range(60)
    ]
    repeated_text = generate_text(rng, 15)
    texts += [
        generate_text(rng, 49),
        generate_text(rng, 50),
        f"{repeated_text} {generate_text(rng, 30)} {repeated_text}",
        f"{repeated_text} {generate_text(rng, 29)} {repeated_text}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows, ", lang string")
    labels_df = table(spark, [], LABELS_SCHEMA)
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    verdicts_df = apply_quality_rules(docs_df, labels_df).select(columns)
    assert to_sorted_tuples(verdicts_df) == to_sorted_tuples(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    filtered_df = drop_rule_failures(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        row for row in rows if compute_expected_counts(row[1])[-1]
    )


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials):
        weights = (comb(trials, k) * 19 ** (trials - k) for k in range(trials + 1))
        total_weight = 20**trials
        return (
            len(
                list(
                    takewhile(
                        lambda cumulative: 80 * cumulative <= total_weight,
                        accumulate(weights),
                    )
                )
            )
            - 1
        )

    sizes = [1, 85, 86, 130, 1000, 16_000]
    trials_df = table(spark, [(n,) for n in sizes], "n long")
    bounds_df = trials_df.select("n", allowed_failures(col("n"), 0.05, 1 / 80))
    assert dict(bounds_df.collect()) == {n: compute_exact_bound(n) for n in sizes}


def test_thresholds_are_calibrated_per_stratum_on_holdout(spark):
    rng = random.Random(4)

    def generate_text_with_symbols(symbol_rate):
        return " ".join(
            word + "###" * (rng.random() < symbol_rate)
            for word in generate_words(rng, 50)
        )

    # High-quality code is as symbol-heavy as some low-quality text, and the rare stratum has too few labels.
    doc_specs = (
        [(None, 1, 0, 0)] * 300
        + [(None, 0, 0.3, 0.6)] * 900
        + [("code", 1, 0, 0.5)] * 300
    )
    doc_specs += (
        [("code", 0, 1, 1)] * 30 + [("rare", 1, 0, 0)] * 20 + [("rare", 0, 1, 1)] * 20
    )
    rows = [
        (n, generate_text_with_symbols(rng.uniform(low, high)), lang)
        for n, (lang, _, low, high) in enumerate(doc_specs * 2)
    ]
    labels_df = table(
        spark,
        [(n, spec[1]) for n, spec in enumerate(doc_specs)]
        + [(0, 0), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    verdicts_df = apply_quality_rules(
        make_documents_df(spark, rows, ", lang string"), labels_df
    )
    rejected_unlabeled_rows = verdicts_df.filter(
        (col("doc_id") >= len(doc_specs)) & ~col("kept")
    ).collect()
    rejected_counts = Counter(
        doc_specs[row.doc_id - len(doc_specs)][:2] for row in rejected_unlabeled_rows
    )
    assert {row.failed_rules for row in rejected_unlabeled_rows} == {"symbols"}
    assert rejected_counts[None, 0] > 850 and rejected_counts["code", 0] == 30
    assert rejected_counts[None, 1] == 0 and rejected_counts["code", 1] <= 0.05 * 300
    assert rejected_counts["rare", 0] == rejected_counts["rare", 1] == 0


def test_forest_learns_xor_and_vectorized_scores_match_tree_traversal():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 2] > 0.7)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000], BoostingParams(trees=20))
    scores = forest.probabilities(features[2000:])
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(node, row):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    margins = np.array(
        [
            forest.prior + sum(traverse_tree(root, row) for root in forest.roots)
            for row in features[2000:2050]
        ]
    )
    assert scores[:50] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_predicts_held_out_labels_for_both_classes(spark, large_dir):
    held_out_df = quality_scores(spark, large_dir).filter("held_out")
    labels_df = read_table(spark, large_dir, "labels")
    acceptance_rates = dict(
        held_out_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.03


def test_model_trained_on_capped_sample_scores_edge_case_rows(spark, monkeypatch):
    rng, training_sizes = random.Random(5), []

    def fit_forest_spy(features, labels, options):
        training_sizes.append(len(labels))
        return fit_forest(features, labels, options)

    monkeypatch.setattr(quality_classifier, "fit_forest", fit_forest_spy)
    rows = [
        (n, generate_text(rng, 40) if n % 2 else generate_text(rng, 40).upper())
        for n in range(200)
    ]
    docs_df = make_documents_df(spark, [*rows, *make_edge_case_rows()])
    labels_df = table(
        spark,
        [(n, n % 2) for n in range(200)] * 2 + [(1000, None), (None, 1), (9999, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs_df, labels_df, max_training_rows=50)
    scores = score_quality(docs_df, model).collect()
    assert training_sizes == [50] and len(scores) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    filtered_df = drop_low_quality(docs_df, model).filter("doc_id < 200")
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 200, 2))


def test_no_documents_or_no_labels(spark):
    docs_df = make_documents_df(spark, [], ", lang string")
    labels_df = table(spark, [], LABELS_SCHEMA)
    model = fit_quality_model(docs_df, labels_df)
    assert (
        apply_quality_rules(docs_df, labels_df).count()
        == score_quality(docs_df, model).count()
        == 0
    )
    assert to_sorted_tuples(
        score_quality(make_documents_df(spark, [(1, None)]), model)
    ) == [(1, 0.5, 1)]
