"""String matching helpers, plus parsers and formatters for sizes, durations and image dimensions.

The stored tables contain only strings. Each parser accepts exactly the format written during collection
and returns null for anything else, so malformed values can't fail a job.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE_PATTERN = r"[0-9]{1,18}"
DURATION_PATTERN = r"[0-9]{1,18}(?:\.[0-9]+)?"
DIMS_PATTERN = r"([0-9]{1,9})x([0-9]{1,9})"
CHECKSUM_PATTERN = r"[0-9a-f]{64}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def _anchor_pattern(pattern: str) -> str:
    # Use `\z` because `$` would also match before a trailing newline.
    return rf"(?s)\A(?:{pattern})\z"


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`."""
    return as_column(text).rlike(_anchor_pattern(pattern))


def extract_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of `pattern`, or return null unless the entire string matches."""
    return F.get(F.regexp_extract_all(text, F.lit(_anchor_pattern(pattern)), group), 0)


def is_non_empty(text: Column | str) -> Column:
    """Check whether `text` is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_size(text: Column | str) -> Column:
    """Parse a size in bytes from a string of digits."""
    return F.when(matches_fully(text, SIZE_PATTERN), as_column(text).try_cast("bigint"))


def parse_duration(text: Column | str) -> Column:
    """Parse a duration in seconds from a string of digits with an optional fractional part."""
    return F.when(
        matches_fully(text, DURATION_PATTERN), as_column(text).try_cast("double")
    )


def parse_width(dims: Column | str) -> Column:
    """Parse the width from `<width>x<height>`."""
    return extract_group(dims, DIMS_PATTERN, 1).cast("int")


def parse_height(dims: Column | str) -> Column:
    """Parse the height from `<width>x<height>`."""
    return extract_group(dims, DIMS_PATTERN, 2).cast("int")


def format_dims(width: Column | str, height: Column | str) -> Column:
    """Format dimensions as `<width>x<height>`, or return null if either is null."""
    return F.concat(
        as_column(width).cast("string"), F.lit("x"), as_column(height).cast("string")
    )


def format_duration(seconds: Column | str) -> Column:
    """Format seconds for `parse_duration`. A plain cast would use scientific notation for very short tracks."""
    return F.call_function("format_number", as_column(seconds), F.lit("0." + "#" * 30))
