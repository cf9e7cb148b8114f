"""Rewrite well-formed JSON that exceeds the limits of Spark's parser.

The parser rejects nesting beyond 1,000 levels, numbers over 1,000 digits and keys over 50,000
characters. The rewritten text stays within these limits and is well-formed if and only if the
original is.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# Input up to this size cannot exceed any parser limit.
ALWAYS_PARSABLE_BYTES = 1000
_MAX_DEPTH = 500
_MAX_DIGITS = 500
_MAX_KEY = 20_000

# Matches a string (with its trailing colon if it is a key), a bracket, a number, or a run of other characters.
_TOKEN = (
    r'(?s)"(?:[^"\\]++|\\.)*+"?(?:\s*+:)?|[\[\]{}]|[0-9][0-9.eE+-]*+|[^"\[\]{}0-9]++'
)
_UNSIGNED_NUMBER = r"^(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?$"


def fit_to_parser_limits(text: Column, separator: Column) -> Column:
    """Rewrite ``text`` to fit the parser's limits, then append ``separator`` and any extracted containers.

    Oversized numbers are replaced with the nearest double and oversized keys with their digest.
    A container at the depth limit is replaced with an empty array and appended after a comma, so
    its syntax is still validated.
    """
    tokens = transform(regexp_extract_all(text, lit(_TOKEN), 0), _shorten_token)
    return _let(
        tokens,
        lambda bound_tokens: _let(
            _nesting_depths(bound_tokens),
            lambda depths: _flatten_nesting(bound_tokens, depths, separator),
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), func)[0]


def _shorten_token(token: Column) -> Column:
    length = F.length(token)
    # Decode before hashing so differently escaped forms of a key get the same digest.
    decoded_key = from_json(
        concat(lit("["), left(token, length - 1), lit("]")), "array<string>"
    )
    hashed_key = concat(lit('"'), sha2(get(decoded_key, 0), 256), lit('":'))
    return (
        when(length <= _MAX_DIGITS, token)
        .when(token.rlike(_UNSIGNED_NUMBER), token.try_cast("double").cast("string"))
        .when(
            token.startswith('"')
            & token.endswith(":")
            & (F.length(get(decoded_key, 0)) > _MAX_KEY),
            hashed_key,
        )
        .otherwise(token)
    )


def _depth_delta(token: Column) -> Column:
    return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)


def _nesting_depths(tokens: Column) -> Column:
    """Return the nesting depth after each token, using a prefix sum whose stride doubles each pass."""

    def prefix_sum_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    exponents = sequence(lit(0), F.length(F.bin(size(tokens))) - 1)
    return aggregate(exponents, transform(tokens, _depth_delta), prefix_sum_step)


def _flatten_nesting(tokens: Column, depths: Column, separator: Column) -> Column:
    """Concatenate tokens in layers of ``_MAX_DEPTH`` levels, preserving their order within each layer."""

    def make_fragment(layer: Column, index: Column, text: Column) -> Column:
        return struct(
            layer.cast("int").alias("layer"), index.alias("at"), text.alias("text")
        )

    def assign_layer(token: Column, index: Column) -> Column:
        depth = greatest(depths[index], depths[index] - _depth_delta(token), lit(1))
        layer = floor(depth / _MAX_DEPTH)
        boundary_fragments = array(
            make_fragment(layer - 1, index, lit("[]")),
            make_fragment(layer, index, concat(lit(","), token)),
        )
        opens_layer = (_depth_delta(token) == 1) & (depth % _MAX_DEPTH == 0)
        return when(opens_layer, boundary_fragments).otherwise(
            array(make_fragment(layer, index, token))
        )

    fragments = concat(
        flatten(transform(tokens, assign_layer)),
        array(make_fragment(lit(0), size(tokens), separator)),
    )
    return array_join(sort_array(fragments)["text"], "")
