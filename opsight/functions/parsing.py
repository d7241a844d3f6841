"""Parsing of text columns that landed unparsed (times, dates, fault-code lists)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction, space or 'T' between date and time.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# 'YYYY-MM-DD', optionally followed by ' 00:00:00'.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"
# A list literal of quoted codes: "['P0087', 'P0325']" or "[]".
CODE_LIST_TEXT = r"^\[\s*('[^']*'(\s*,\s*'[^']*')*)?\s*\]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c) -> Column:
    """Zone-less timestamp from the accepted text forms; anything else gives null."""
    s = _col(c)
    return F.when(s.rlike(TIMESTAMP_TEXT), F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"))


def parse_date_text(c) -> Column:
    """Date from 'YYYY-MM-DD' (optionally with ' 00:00:00'); anything else gives null."""
    s = _col(c)
    return F.when(s.rlike(DATE_TEXT), F.substring(s, 1, 10).try_cast("date"))


def parse_code_list(c) -> Column:
    """Array of codes from list text, in order; '[]' gives an empty array, bad text null."""
    s = _col(c)
    return F.when(s.rlike(CODE_LIST_TEXT), F.regexp_extract_all(s, F.lit("'([^']*)'"), 1))
