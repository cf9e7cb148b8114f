"""Detect license notices in documents with an exact set-similarity join in DataFrame expressions.

Texts are split into blocks, and blocks and templates are tokenized into sets of word bigrams. A block
matches a template if it contains a given fraction of the template's bigrams. The join follows PPJoin
(Xiao et al., 2008): tokens are ordered by ascending corpus frequency, only each template's prefix is
indexed, and length and positional filters prune candidates before the overlap is computed.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from viewtally.llm.corpus import create_literal_df, text_or_empty
from viewtally.plans.reuse import with_pushdown_barrier, materialize

# Java regexes match a class of individual characters in one lookup, much faster than multiple ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_TOKENS = 200_000

# License names, reported wherever their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# (label, text) pairs for the standard short notices and opening sentences of public licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "terms of the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
    block_separator: str = r"\n\s*\n",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase ``mentions`` and template ``matches`` for each row.

    Words are case-insensitive and delimited by ASCII punctuation, spaces and control characters.
    Blocks default to paragraphs because notices wrap across lines. Each mention has a zero-based start
    position ``word`` and a ``label``. Each match has a ``block`` index, a ``label`` and a
    ``containment`` score. All templates that meet the threshold are reported; templates with fewer
    than two words never match. Both arrays are sorted, and are empty for an empty text. Null and
    duplicate ids are passed through, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    token_sets = [
        (label, sorted(tokens))
        for label, text in templates
        if (tokens := _tokenize_template(text))
    ]
    if sum(len(tokens) for _, tokens in token_sets) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates hold more than {MAX_TEMPLATE_TOKENS} tokens")
    ratio = Fraction(threshold).limit_denominator(10**6)
    rows = [
        (i, label, math.ceil(ratio * len(bigrams)), "\n".join(bigrams))
        for i, (label, bigrams) in enumerate(token_sets)
    ]
    template_tokens = create_literal_df(
        docs.sparkSession, rows, "template int, label string, needed int, token string"
    )
    template_tokens = template_tokens.withColumn("token", explode(split("token", "\n")))

    vocabulary = sorted({token for _, tokens in token_sets for token in tokens})
    scanned = materialize(_scan(docs, vocabulary, phrases, block_separator))
    block_tokens = scanned.select(
        "row", posexplode("blocks").alias("block", "tokens")
    ).select("row", "block", explode("tokens").alias("token"))
    matches = (
        _containment_join(block_tokens, template_tokens)
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("block", "label", "containment"))).alias(
                "matches"
            )
        )
    )
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("matches", array()).alias("matches")
    )


def _tokenize_template(text: str) -> set[str]:
    return set(map(" ".join, pairwise(re.findall(_WORD_PATTERN, text.lower()))))


def _scan(
    docs: DataFrame,
    vocabulary: list[str],
    phrases: Mapping[str, str],
    block_separator: str,
) -> DataFrame:
    """Tokenize texts and find mentions in a single pass, keeping only tokens in the template vocabulary."""

    def extract_template_tokens(words: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            return when(
                word.isin(first_words), concat(word, lit(" "), get(words, index + 1))
            )

        return array_distinct(
            F.filter(
                transform(words, build_bigram), lambda token: token.isin(vocabulary)
            )
        )

    first_words = sorted({token.partition(" ")[0] for token in vocabulary})
    block_texts = split(lower(text_or_empty()), block_separator)
    blocks = transform(
        block_texts, lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0)
    )
    empty_array = array().cast("array<struct<word:int,label:string>>")
    mentions = concat(
        empty_array,
        *[
            _find_mentions(col("words"), phrase, label)
            for phrase, label in phrases.items()
        ],
    )
    return (
        docs.select("doc_id", with_pushdown_barrier(blocks).alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            sort_array(mentions).alias("mentions"),
            transform("blocks", extract_template_tokens).alias("blocks"),
        )
    )


def _find_mentions(words: Column, phrase: str, label: str) -> Column:
    phrase_words = re.findall(_WORD_PATTERN, phrase.lower())

    def matches_at(index: Column) -> Column:
        return (words[index] == phrase_words[0]) & (
            F.slice(words, index + 1, len(phrase_words)) == lit(phrase_words)
        )

    is_candidate = array_contains(words, phrase_words[0]) & array_contains(
        words, phrase_words[-1]
    )
    starts = when(
        is_candidate, F.filter(sequence(lit(0), size(words) - 1), matches_at)
    ).otherwise(array())
    return transform(
        starts, lambda index: struct(index.alias("word"), lit(label).alias("label"))
    )


def _containment_join(block_tokens: DataFrame, template_tokens: DataFrame) -> DataFrame:
    """Return the block-template pairs whose token overlap is at least the template's ``needed`` count."""
    occurrences = block_tokens.select("token").union(template_tokens.select("token"))
    # There is one row per template token, so the unpartitioned window and the broadcasts are bounded in size.
    rank = row_number().over(Window.orderBy("count", "token"))
    ranks = broadcast(
        materialize(
            occurrences.groupBy("token").count().select("token", rank.alias("rank"))
        )
    )
    sorted_ranks = sort_array(collect_list("rank"))

    templates = materialize(
        template_tokens.join(ranks, "token")
        .groupBy("template", "label", "needed")
        .agg(sorted_ranks.alias("wanted"))
    )
    prefixes = (
        templates.select("*", posexplode("wanted").alias("wanted_at", "rank"))
        .filter("size(wanted) - wanted_at >= needed")
        .select("rank", "template", "needed")
    )
    length_filter = size("held") >= col("needed")
    positional_filter = size("held") - col("held_at") >= col("needed")
    return (
        block_tokens.join(ranks, "token")
        .groupBy("row", "block")
        .agg(sorted_ranks.alias("held"))
        .select("*", posexplode("held").alias("held_at", "rank"))
        .join(broadcast(prefixes), "rank")
        .filter(length_filter & positional_filter)
        .join(broadcast(templates.drop("needed")), "template")
        .withColumn("common", with_pushdown_barrier(array_intersect("held", "wanted")))
        # A pair can join on several tokens. Deduplicate by keeping the row for the rarest one.
        .filter("size(common) >= needed AND rank = array_min(common)")
        .select(
            "row",
            "block",
            "label",
            (size("common") / size("wanted")).alias("containment"),
        )
    )
