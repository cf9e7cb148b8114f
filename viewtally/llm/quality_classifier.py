"""Score document quality with boosted trees trained on text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from viewtally.llm.batches import (
    dictionary_encode_lists,
    dictionary_encode_words,
    derive_columns,
    list_array,
    offsets_to_segment_ids,
    flatten_bytes,
    sum_segments,
    iter_slice_bounds,
)
from viewtally.llm.boosting import BoostingParams, Forest, fit_forest
from viewtally.llm.corpus import get_unanimous_labels, text_or_empty
from viewtally.plans.reuse import materialize

KEEP_THRESHOLD = 0.3

# Each byte group yields one feature: its fraction of a text's characters. The last group contains
# the UTF-8 lead bytes of non-ASCII characters.
_BYTE_GROUPS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n\r",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "other_punctuation": b"\"'()+-/=@[\\]^_`{}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
STATISTICS = (
    *_BYTE_GROUPS,
    "log_characters",
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "line_length",
    "repeated_words",
    "top_word",
    "repeated_pairs",
    "top_pair",
    "repeated_lines",
    "top_line",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels.quality`` (1: good, 0: bad) from the text of labelled documents.

    At most ``max_training_rows`` documents are sampled by hashing their ids. Null labels, null ids
    and ids with conflicting labels are excluded, and duplicate ids count once. With no labels, the
    model scores every text 0.5.
    """
    valid_labels = materialize(
        get_unanimous_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    id_hash = xxhash64("doc_id")
    # Downsample before the limit so that the many tasks of a large table do not each send a full sample.
    sample_fraction = 2 * max_training_rows / max(valid_labels.count(), 1)
    sample = (
        valid_labels.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(id_hash)
        .limit(max_training_rows)
    )

    def extract_features(texts: pa.Array) -> list:
        return [
            list_array(
                compute_text_statistics(texts).ravel(),
                np.arange(len(texts) + 1) * len(STATISTICS),
            )
        ]

    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    training_data = (
        derive_columns(
            labelled,
            [text_or_empty()],
            extract_features,
            "statistics array<double>",
            ["doc_id", "label"],
        )
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(training_data["statistics"])
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, training_data["label"].to_numpy(), params)


def model_to_table(spark: SparkSession, model: Forest) -> DataFrame:
    """Serialize a model to a single-row DataFrame that can be saved as a table and reused on other corpora."""
    fields = {name: [value] for name, value in vars(model).items()}
    return spark.createDataFrame(pa.table({**fields, "statistics": [STATISTICS]}))


def model_from_table(table: DataFrame) -> Forest:
    """Deserialize a model from the output of :func:`model_to_table`."""
    fields = table.first().asDict()
    if tuple(fields.pop("statistics")) != STATISTICS:
        raise ValueError("the model was fitted on other statistics; fit it again")
    return Forest(
        **{
            name: np.array(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )


def quality_score(text: Column, model: Forest) -> Column:
    """Return the probability, from 0 to 1, that a text is high quality. Null text is treated as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(compute_text_statistics(texts[start:end]))
            for start, end in iter_slice_bounds(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(coalesce(text, lit("")))


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``) for each row.

    Scores depend only on the text. Null and duplicate ids are passed through.
    """
    scored = docs.select("doc_id", quality_score(col("text"), model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Drop the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(quality_score(col("text"), model) >= threshold)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` features per text. All features are 0 for an empty text."""
    data, offsets = flatten_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    n_characters = np.diff(offsets) - byte_counts[:, 0x80:0xC0].sum(axis=1)

    vocabulary, codes, word_offsets = dictionary_encode_words(texts)
    n_words = np.diff(word_offsets)
    text_ids = offsets_to_segment_ids(word_offsets)
    lengths = pc.binary_length(vocabulary).to_numpy()[codes]
    is_bigram = text_ids[1:] == text_ids[:-1]
    bigrams = pa.array(
        (codes[:-1].astype(np.int64) * len(vocabulary) + codes[1:])[is_bigram]
    ).dictionary_encode()
    _, line_codes, line_offsets = dictionary_encode_lists(pc.split_pattern(texts, "\n"))

    return np.column_stack(
        [
            *[
                _safe_ratio(byte_counts[:, list(group)].sum(axis=1), n_characters)
                for group in _BYTE_GROUPS.values()
            ],
            np.log1p(n_characters),
            np.log1p(n_words),
            *[
                _safe_ratio(sum_segments(values, word_offsets), n_words)
                for values in (lengths, lengths <= 3, lengths >= 15)
            ],
            np.log1p(_safe_ratio(n_words, np.diff(line_offsets))),
            *_compute_repetition_ratios(codes, text_ids, len(texts)),
            *_compute_repetition_ratios(
                bigrams.indices.to_numpy(), text_ids[1:][is_bigram], len(texts)
            ),
            *_compute_repetition_ratios(
                line_codes, offsets_to_segment_ids(line_offsets), len(texts)
            ),
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_repetition_ratios(
    codes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text fractions of items that repeat any earlier item and that repeat the most frequent item."""
    keys, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    n_items = np.bincount(text_ids, minlength=n_texts)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 32, counts - 1)
    return _safe_ratio(
        np.bincount(keys >> 32, counts - 1, n_texts), n_items
    ), _safe_ratio(max_repeats, n_items)
