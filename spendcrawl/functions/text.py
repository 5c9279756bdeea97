"""String column functions built from Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C to U+001F, written as a Java regex class.
PY_WHITESPACE_CLASS = (
    "[\\x09-\\x0d\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip()`` does."""
    ws = PY_WHITESPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+\\z", "")


def normalize_city(c) -> Column:
    """Remove every ``*``, upper-case (full Unicode mapping), then trim U+0020 spaces only."""
    return F.trim(F.upper(F.replace(_col(c), F.lit("*"), F.lit(""))))


def form_encode(c) -> Column:
    """Form-encode text as a query value: UTF-8 bytes, space as ``+``.

    Letters, digits and ``_ . - ~`` stay; every other byte becomes ``%XX`` in
    upper-case hex. Spark's ``url_encode`` keeps ``*`` and escapes ``~``, so
    those two are swapped back.
    """
    encoded = F.url_encode(_col(c))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    days = F.floor(F.unix_micros(_col(c)) / F.lit(float(micros_per_day)))
    return F.date_from_unix_date(days.cast("int"))


def lookup_code(c, table: dict) -> Column:
    """Map a text value through a small code table; NULL for a value not in it."""
    pairs = []
    for key, value in table.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
