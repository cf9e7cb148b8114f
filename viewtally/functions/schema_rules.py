"""JSON Schema validation implemented as column expressions.

Violations are reported as ``keyword:field``, such as ``pattern:video_id`` or
``type:metadata.os``; ``$`` denotes the payload root. The error codes are stable, so they can be
used in metrics and alerts.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, least, length, lit, when

from viewtally.functions.json_values import has_type, get_json_field
from viewtally.schemas import LAST_EPOCH_SECOND

MALFORMED = "malformed_json"

_STRUCTURAL_KEYWORDS = {"type", "required", "properties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
}


def first_violation(document: Column, schema: Mapping) -> Column:
    """Return the error code of the first check a parsed payload fails, or null if it is valid.

    A value's type is checked first, then its required keys, its own constraints and finally its
    properties, each in schema order. Values are not coerced and unknown fields are allowed.
    Unsupported keywords raise ``ValueError``, since ignoring them would let invalid events through.
    """
    conditions, error_codes = zip(
        (document.isNull(), MALFORMED), *_generate_checks(document, schema, ())
    )
    # Unlike CASE branches, these conditions are all evaluated, so Spark extracts each field only once.
    first_failed_index = least(
        lit(len(error_codes)), *[when(failed, i) for i, failed in enumerate(conditions)]
    )
    return get(lit(list(error_codes)), first_failed_index)


def _generate_checks(
    value: Column, schema: Mapping, path: tuple[str, ...]
) -> Iterator[tuple[Column, str]]:
    """Yield (failure condition, error code) pairs. No condition is true if ``value`` is missing."""
    field_name = ".".join(path) or "$"
    declared_type = schema.get("type")
    if declared_type:
        allowed_types = (
            [declared_type] if isinstance(declared_type, str) else declared_type
        )
        yield ~reduce(
            operator.or_, (has_type(value, type_name) for type_name in allowed_types)
        ), f"type:{field_name}"

    def guard_type(type_name: str) -> Column:
        """Null out values of other JSON types, unless the declared type check already covers them."""
        is_type_checked = declared_type == type_name or (declared_type, type_name) == (
            "integer",
            "number",
        )
        return value if is_type_checked else when(has_type(value, type_name), value)

    for key in schema.get("required", ()):
        is_missing = (
            guard_type("object").isNotNull() & get_json_field(value, key).isNull()
        )
        yield is_missing, f"required:{'.'.join((*path, key))}"

    for keyword, constraint in schema.items():
        match keyword:
            case "pattern":
                # With (?d), the $ anchor allows one trailing line feed but no other line terminator.
                failed = (
                    ~guard_type("string").try_cast("string").rlike(f"(?d){constraint}")
                )
            case "minLength":
                failed = length(guard_type("string").try_cast("string")) < constraint
            case "maxLength":
                failed = length(guard_type("string").try_cast("string")) > constraint
            case "minimum":
                failed = guard_type("number").try_cast("double") < constraint
            case "maximum":
                failed = guard_type("number").try_cast("double") > constraint
            case "enum":
                failed = _violates_enum(
                    value, guard_type("string").try_cast("string"), constraint
                )
            case _ if keyword in _STRUCTURAL_KEYWORDS | _ANNOTATION_KEYWORDS:
                continue
            case _:
                raise ValueError(
                    f"unsupported schema keyword {keyword!r} at {field_name}"
                )
        yield failed, f"{keyword}:{field_name}"

    if path == ("event_timestamp",):
        yield ~guard_type("number").try_cast("double").between(
            0, LAST_EPOCH_SECOND
        ), f"range:{field_name}"

    for key, subschema in schema.get("properties", {}).items():
        yield from _generate_checks(get_json_field(value, key), subschema, (*path, key))


def _violates_enum(value: Column, text: Column, allowed_values: Sequence) -> Column:
    if not all(isinstance(option, str) for option in allowed_values):
        raise ValueError(f"only strings are supported in an enum: {allowed_values!r}")
    return ~coalesce(text.isin(list(allowed_values)), value.isNull())
