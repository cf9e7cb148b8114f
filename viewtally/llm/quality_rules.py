"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Calibration follows Learn then Test (Angelopoulos et al., 2021). A training split of the labelled
documents proposes the strictest useful cutoff for each rule. All cutoffs are then relaxed together
in steps (the ``rung`` column) until nothing is rejected. The remaining labelled documents form the
holdout set: in each stratum, the steps are tested from lenient to strict with an exact binomial
test, and the last one that passes is used. Fixed-sequence testing needs no correction across steps,
and a Bonferroni correction covers the strata. All per-document work uses DataFrame expressions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.llm.corpus import (
    get_unanimous_labels,
    broadcast_if_small,
    row_key,
    text_or_empty,
    exclude_keys,
)
from viewtally.plans.reuse import with_pushdown_barrier, materialize

# In Java regexes, whitespace means the space character and tab through carriage return.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Each rule caps a ratio between 0 and 1, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repetition": ("n_repeat_words", "n_words"),
}
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_lines",
]
# Cutoffs are proposed in increments of 1 / _GRID and relaxed over _RUNGS steps.
_GRID, _RUNGS = 200, 50


@dataclass(frozen=True)
class RiskControl:
    """Thresholds for the fixed base rules and the risk bound for the calibrated rules.

    With probability ``confidence``, simultaneously across all strata, the calibrated rules together
    reject at most ``max_false_rejection`` of the good documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 70


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad). Null labels and ids with
    conflicting labels are ignored, and duplicate texts count once during calibration. A null
    stratum is treated as its own group. If a stratum has too few labels for the guarantee, only
    the base rules apply. A ratio equal to its cutoff passes. Empty text fails the base rules.
    Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are ignored.
    """
    return _evaluate_rules(docs, labels, control).select(
        "key.doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def drop_rule_failures(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, preserving all input columns."""
    return exclude_keys(
        docs,
        row_key(),
        _evaluate_rules(docs, labels, control).filter("NOT kept").select("key"),
    )


def _evaluate_rules(
    docs: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    counts = materialize(text_counts(docs, control))
    cutoffs = broadcast_if_small(calibrate_cutoffs(counts, labels, control))
    failed_rules = concat_ws(
        ",", *[when(_rule_ratio(rule) > col(rule), lit(rule)) for rule in RULES]
    )
    return (
        counts.join(cutoffs, "stratum", "left")
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (col("failed_rules") == ""))
    )


def text_counts(docs: DataFrame, control: RiskControl = RiskControl()) -> DataFrame:
    """Return ``key``, ``stratum``, the counts used by the rules, and ``base_failed`` for each row."""
    text = text_or_empty()
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        row_key().alias("key"),
        # Wrap the stratum in a struct to make it a null-safe join key.
        struct(col(control.stratum).alias("name")).alias("stratum"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        length(regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"),
    )
    counts = _with_repeat_candidates(tokenized).withColumns(
        {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(col("suspects")),
        }
    )
    too_repetitive = 100 * col("n_repeat_words") > control.max_repeat_percent * col(
        "n_words"
    )
    return counts.select(
        "key", "stratum", *[col(name).cast("long") for name in _COUNT_COLUMNS]
    ).withColumn("base_failed", (col("n_words") < control.min_words) | too_repetitive)


def _find_duplicates_by_key(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their ``key`` with another element."""
    return F.filter(
        sorted_array,
        lambda x, i: key(x).isin(
            key(get(sorted_array, i - 1)), key(get(sorted_array, i + 1))
        ),
    )


def _with_repeat_candidates(df: DataFrame) -> DataFrame:
    """Add ``suspects``, a sorted array with the text and start index of each n-gram with a duplicate hash.

    All n-grams are sorted as packed longs (32-bit hash, 32-bit start index), so only these few
    candidates need to be sorted as strings.
    """
    words = col("words")

    def pack_ngram(word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(word, *[words[start + n] for n in range(1, _REPEAT_WINDOW)]), 32
        ).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *[words[start + n] for n in range(_REPEAT_WINDOW)]).alias(
                "text"
            ),
            start.alias("at"),
        )

    first_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    candidates = transform(
        _find_duplicates_by_key(col("numbers"), lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    return (
        df.withColumn("numbers", transform(first_words, pack_ngram))
        .withColumn("numbers", with_pushdown_barrier(sort_array("numbers")))
        .withColumn("suspects", with_pushdown_barrier(sort_array(candidates)))
    )


def _count_words_in_repeats(candidates: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def make_state(n_words: Column, end: Column) -> Column:
        return struct(n_words.alias("words"), end.alias("end"))

    def add_ngram(acc: Column, start: Column) -> Column:
        end = start + _REPEAT_WINDOW
        return make_state(acc.words + end - greatest(start, acc.end), end)

    starts = sort_array(
        _find_duplicates_by_key(candidates, lambda ngram: ngram.text).at
    )
    return aggregate(starts, make_state(lit(0), lit(0)), add_ngram).words


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(col(denominator), lit(1))


def calibrate_cutoffs(
    counts: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Calibrate each rule's cutoff per ``stratum`` from the output of :func:`text_counts`.

    The result also includes ``n_holdout``, the number of good documents in the holdout set.
    """
    # Deduplicate texts: duplicates are not independent samples and must not leak across the split.
    labelled = materialize(
        counts.filter("NOT base_failed")
        .select("key.*", "stratum", *_COUNT_COLUMNS)
        .join(get_unanimous_labels(labels), "doc_id")
        .drop("doc_id")
        .distinct()
        .withColumn("held_out", pmod("text_hash", lit(100)) < control.holdout_percent)
    )
    proposed_cutoffs = _propose_cutoffs(labelled.filter("NOT held_out"))

    def relax_cutoff(rule: str, step: Column) -> Column:
        return 1 - (1 - proposed_cutoffs[rule]) * (1 - step / _RUNGS)

    def is_rejected(step: Column) -> Column:
        return greatest(
            *[_rule_ratio(rule) > relax_cutoff(rule, step) for rule in RULES]
        )

    # Rejection is monotonic, so the number of steps that reject a document is its first passing step.
    first_passing_step = size(F.filter(sequence(lit(0), lit(_RUNGS - 1)), is_rejected))
    holdout = labelled.filter("held_out AND label = 1").select(
        "stratum", first_passing_step.alias("rung")
    )
    histogram = materialize(holdout.groupBy("stratum", "rung").count())
    strata = histogram.groupBy("stratum").agg(F.sum("count").alias("n_holdout"))
    alpha = (1 - control.confidence) / max(strata.count(), 1)
    failure_limits = strata.withColumn(
        "allowed",
        allowed_failures(col("n_holdout"), control.max_false_rejection, alpha),
    )
    rejected_below = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(desc("rung"))
    )
    required_step = when(col("allowed") < 0, _RUNGS).otherwise(col("rung"))
    return (
        histogram.withColumn("rejected_below", rejected_below)
        .join(failure_limits, "stratum")
        .filter("rejected_below > allowed")
        .groupBy("stratum", "n_holdout")
        .agg(*[relax_cutoff(rule, F.max(required_step)).alias(rule) for rule in RULES])
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return the median error-minimizing cutoff for each rule, or 1 if no cutoff reduces errors."""
    bins = create_map(
        *[
            expr
            for rule in RULES
            for expr in (lit(rule), ceil(_rule_ratio(rule) * _GRID))
        ]
    )
    histogram = labelled.select(explode(bins).alias("rule", "step"), "label").groupBy(
        "rule", "step"
    )
    net_counts = {
        (rule, step): net
        for rule, step, net in histogram.agg(F.expr("sum(2 * label - 1)")).collect()
    }
    cutoffs = {}
    for rule in RULES:
        good_minus_bad = list(
            accumulate(net_counts.get((rule, step), 0) for step in range(_GRID + 1))
        )
        best_steps = [
            step
            for step, score in enumerate(good_minus_bad)
            if score == max(good_minus_bad)
        ]
        cutoffs[rule] = (
            1.0 if best_steps[-1] == _GRID else best_steps[len(best_steps) // 2] / _GRID
        )
    return cutoffs


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with ``P(Binomial(trials, rate) <= k) <= alpha``, or -1 if there is none.

    Observing at most k failures rejects the hypothesis that the failure rate is ``rate`` or higher.
    Sums are computed in log space because the terms underflow for large holdout sets.
    """

    def make_state(log_pmf: Column, log_cdf: Column, max_k: Column) -> Column:
        return struct(
            log_pmf.alias("term"), log_cdf.alias("total"), max_k.alias("largest")
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + log((trials - k) / (k + 1) * rate / (1 - rate))
        log_cdf = greatest(log_pmf, acc.total) + log1p(exp(-F.abs(log_pmf - acc.total)))
        return make_state(
            log_pmf,
            log_cdf,
            when(acc.total <= math.log(alpha), k).otherwise(acc.largest),
        )

    log_pmf_zero = trials * math.log1p(-rate)
    candidates = sequence(lit(0).cast("long"), floor(trials * rate))
    return aggregate(
        candidates,
        make_state(log_pmf_zero, log_pmf_zero, lit(-1).cast("long")),
        add_term,
    ).largest
