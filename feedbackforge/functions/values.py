"""Column expressions for typed values: null-like strings, NaN ratings, ISO dates, versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings a CSV reader treats as missing values (the pandas defaults).
NULL_LIKE_STRINGS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Accepted created_at layouts: date, date and time with a space, or with a T.
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"


def is_null_like(col: Column) -> Column:
    """True when the string is exactly one of the null-like spellings."""
    return col.isin(*NULL_LIKE_STRINGS)


def null_if_null_like(col: Column) -> Column:
    return F.when(is_null_like(col), F.lit(None).cast("string")).otherwise(col)


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so that averages and comparisons skip it."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def parse_iso_timestamp(col: Column) -> Column:
    """'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS' as timestamp_ntz.

    Any other layout, an impossible calendar date or time, or null gives null.
    No time zone is involved: the fields are assembled directly.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(col, _ISO_DATE, i)

    ok = col.rlike(_ISO_DATE)
    has_time = part(4) != ""

    def num(i: int) -> Column:
        return F.when(has_time, part(i).cast("int")).otherwise(F.lit(0))

    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), num(4), num(5), num(6).cast("decimal(16,6)")
    )
    return F.when(ok, ts)


def number_or_null(col: Column) -> Column:
    """A string that parses as a finite or infinite number, else null (NaN counts as missing)."""
    return nan_to_null(col.try_cast("double"))


def version_key(col: Column) -> Column:
    """Dot-separated version parts as an array of integers, for numeric ordering."""
    return F.transform(F.split(col, r"\."), lambda p: p.try_cast("bigint"))
