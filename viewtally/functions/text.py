"""Text normalization. Case conversion is ASCII-only, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace, translate, trim

NO_REFERRER = "(none)"


def lower_ascii(text: Column) -> Column:
    """Convert the ASCII letters in ``text`` to lowercase."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def upper_ascii(text: Column) -> Column:
    """Convert the ASCII letters in ``text`` to uppercase."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def traffic_source(referrer: Column) -> Column:
    """Return the host of an HTTP(S) URL without ``www.``, or else the referrer itself, in lowercase."""
    host_or_text = regexp_replace(
        trim(referrer), r"(?is)\Ahttps?://(?:www\.)?([^/:?#]*).*", "$1"
    )
    return coalesce(lower_ascii(nullif(host_or_text, lit(""))), lit(NO_REFERRER))
