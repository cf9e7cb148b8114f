"""Strict JSON parsing built on Spark's variant type.

``from_json`` accepts single quotes, coerces numbers to strings and cannot distinguish a null from
a missing key. Variants avoid these problems, so payloads are parsed into variants and values are
extracted only after their JSON type has been checked.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha1,
    str_to_map,
    substring,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    variant_get,
    when,
)

from viewtally.functions.oversized_json import (
    ALWAYS_PARSABLE_BYTES,
    fit_to_parser_limits,
)

# Maps the three-letter prefix of a variant's SQL type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "OBJ": "object",
    "ARR": "array",
    "BOO": "boolean",
    "VOI": "null",
}

_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_TOKEN = r"[0-9][0-9.eE+-]*"
# A number that overflows a double has an exponent of three or more digits or a very long run of digits.
_MAYBE_HUGE_NUMBER = r'[0-9](?:[eE]\+?[0-9]{3,}+(?![\w"])|[0-9]{200})'


def decode_utf8(payload: Column) -> Column:
    """Decode the payload as UTF-8, returning null if the bytes are invalid."""
    return try_validate_utf8(payload.cast("string"))


def parse_with_digest(text: Column) -> Column:
    """Parse ``[text, "digest of text"]``; pass the result to :func:`unwrap_verified_json`.

    Spark's parser ignores anything after the first value. Inside the array, trailing text either
    causes a syntax error or shifts the digest from index 1, and a payload cannot spoof the check
    by embedding its own digest. Long input that fails to parse is rewritten to fit the parser's
    limits and retried.
    """

    def parse_array(elements: Column) -> Column:
        return try_parse_json(concat(lit("["), elements, lit("]")))

    digest_suffix = concat(lit(',"'), sha1(text), lit('"'))
    fallback = when(
        octet_length(text) > ALWAYS_PARSABLE_BYTES,
        parse_array(fit_to_parser_limits(text, digest_suffix)),
    )
    return coalesce(parse_array(concat(text, digest_suffix)), fallback)


def unwrap_verified_json(wrapped: Column, text: Column) -> Column:
    """Return the parsed variant if ``text`` is exactly one strict JSON value, otherwise null."""
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == sha1(text)
    return when(
        is_single_value & ~_has_huge_number(text),
        variant_get(wrapped, "$[0]", "variant"),
    )


def _has_huge_number(text: Column) -> Column:
    """Return whether valid JSON contains a number that would silently parse as infinity."""
    without_strings = regexp_replace(text, _STRING_TOKEN, "")
    numbers = regexp_extract_all(without_strings, lit(_NUMBER_TOKEN), lit(0))
    has_overflow = array_contains(numbers.try_cast("array<double>"), float("inf"))
    return text.rlike(_MAYBE_HUGE_NUMBER) & has_overflow


def get_json_field(value: Column, key: str) -> Column:
    """Return the variant at ``key``, or SQL null if ``value`` is not an object or lacks the key."""
    quote = "'" if '"' in key else '"'
    return try_variant_get(value, f"$[{quote}{key}{quote}]", "variant")


def variant_as_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants, returning null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def variant_as_array(value: Column) -> Column:
    """Convert a JSON array to an array of variants, returning null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, object, array, boolean or null); SQL null if missing."""
    type_map = str_to_map(
        lit(
            ",".join(
                f"{prefix}:{json_name}" for prefix, json_name in _JSON_TYPES.items()
            )
        )
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 3))


def is_whole_number(number: Column) -> Column:
    """Return whether a variant number has no fractional part, e.g. ``1.0`` or ``1e3``."""
    sql_type = schema_of_variant(number)
    return when(sql_type == "DOUBLE", number.try_cast("double") % 1 == 0).otherwise(
        (sql_type == "BIGINT") | sql_type.endswith(",0)")
    )


def has_type(value: Column, type_name: str) -> Column:
    """Return whether a variant has the JSON Schema type ``type_name``; SQL null if missing."""
    if type_name == "integer":
        return has_type(value, "number") & is_whole_number(value)
    if type_name == "object":
        # Cheaper than inferring the schema of every nested field.
        as_struct = try_variant_get(value, "$", "struct<any:variant>")
        return when(value.isNotNull(), as_struct.isNotNull())
    prefixes = [
        prefix for prefix, json_name in _JSON_TYPES.items() if json_name == type_name
    ]
    if not prefixes:
        raise ValueError(f"unknown JSON type: {type_name!r}")
    return substring(schema_of_variant(value), 1, 3).isin(prefixes)
