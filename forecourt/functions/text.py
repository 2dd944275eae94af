"""Cleaning, recoding and strict parsing of exported text."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format used in the issue report, e.g. 05-Sep-2021.
REPORT_DATE_FORMAT = "dd-MMM-yyyy"

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[0-9]{2}:[0-9]{2}(:[0-9]{2})?"


def quoted(column: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return "`" + column.replace("`", "``") + "`"


def empty_to_null(column: str) -> Column:
    """Convert empty strings to null without trimming whitespace."""
    return F.nullif(column, F.lit(""))


def recode(column: str, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches in a single pass, leaving unmapped values and nulls unchanged."""
    if not mapping:
        return F.col(column)
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup, column), column)


def fold_ascii(value: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)


def leading_date(column: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return F.regexp_extract(column, f"^{_ISO_DATE}", 0).try_cast("date")


def exact_timestamp(column: str) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd[ HH:mm[:ss]]`` format, returning null otherwise."""
    return F.regexp_extract(column, rf"^{_ISO_DATE}( {_ISO_TIME})?\z", 0).try_cast(
        "timestamp_ntz"
    )


def key_number(column: str, prefix_length: int = 5) -> Column:
    """Extract the number from a key like ``TASK-17``; null unless the suffix is 1 to 18 digits."""
    return F.regexp_extract(
        column, rf"(?s)^.{{{prefix_length}}}([0-9]{{1,18}})\z", 1
    ).try_cast("bigint")


def format_report_date(day: Column) -> Column:
    return F.date_format(day, REPORT_DATE_FORMAT)
