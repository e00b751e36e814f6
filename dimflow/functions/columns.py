"""Scalar column expressions: keys, casts, path-derived dates and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def named(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def composite_key(*parts: Column | str, sep: str = "-") -> Column:
    """Business key from parts cast to text, joined by ``sep`` and skipping NULL parts.

    (NULL, 'V1') gives 'V1', ('', 'V1') gives '-V1', and two NULL parts give ''. The key is
    built before blanks are nulled, so callers turn '' into NULL afterwards.
    """
    return F.concat_ws(sep, *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts])


def blank_to_null_column(col: Column | str) -> Column:
    """The value, or NULL where it is exactly the empty string (nothing is trimmed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def from_epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds to an exact timestamp (1772323200123 -> 2026-03-01 00:00:00.123)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c.try_cast("long"))


# A plain decimal number: optional sign, digits, optional fraction. Group 1 is the integer part.
_PLAIN_DECIMAL = r"^([+-]?\d+)(\.\d*)?$"


def int_from_text(col: Column | str, source_type: T.DataType | None = None, target: str = "int") -> Column:
    """Integer value of a column that should hold an int (or another integral ``target``).

    Integral input is range-checked; text gives its integer part when it is a plain decimal
    number ('12.7' -> 12, ' 12 ' -> 12) and NULL otherwise ('abc', '', '1e3', overflow).
    """
    c = F.col(col) if isinstance(col, str) else col
    if source_type is not None and not isinstance(source_type, T.StringType):
        return c.try_cast(target)
    digits = F.regexp_extract(F.trim(c.cast("string")), _PLAIN_DECIMAL, 1)
    return F.when(digits != "", digits.try_cast(target))


def ingest_date_parts(path: Column | str) -> dict[str, Column]:
    """Ingest year, month and day strings from a file path, as landing partitions them.

    year: the four digits after the first 'year=' followed by four digits, else NULL.
    month, day: the one or two digits after the first 'month=' / 'day=' followed by a digit,
    left-padded with '0' to two characters, '00' when absent. Matches are unanchored
    ('birthday=12' gives day '12') and are not checked as dates.
    """
    p = F.col(path) if isinstance(path, str) else path
    year = F.regexp_extract(p, r"year=(\d{4})", 1)
    month = F.regexp_extract(p, r"month=(\d{1,2})", 1)
    day = F.regexp_extract(p, r"day=(\d{1,2})", 1)
    return {
        "ingest_year": F.nullif(year, F.lit("")),
        "ingest_month": F.lpad(month, 2, "0"),
        "ingest_day": F.lpad(day, 2, "0"),
    }


def null_safe_differs(left: Column, right: Column) -> Column:
    """True when two values differ, NULL counting as equal to NULL and unequal to any value."""
    return ~left.eqNullSafe(right)


_MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def text_of(col: Column | str, data_type: T.DataType) -> Column:
    """A value rendered as text: integers in decimal; timestamps in UTC as
    'YYYY-MM-DD HH:MM:SS' plus '.' and the fraction without trailing zeros when non-zero
    (independent of the session time zone)."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, T.TimestampType):
        us = F.unix_micros(c)
        rem = F.pmod(us, F.lit(_MICROS_PER_DAY))
        two = lambda x: F.lpad(x.cast("string"), 2, "0")
        clock = F.concat_ws(
            ":",
            two(F.floor(rem / 3_600_000_000)),
            two(F.pmod(F.floor(rem / 60_000_000), F.lit(60))),
            two(F.pmod(F.floor(rem / 1_000_000), F.lit(60))),
        )
        base = F.concat(utc_date(c).cast("string"), F.lit(" "), clock)
        frac = F.regexp_replace(F.lpad(F.pmod(rem, F.lit(1_000_000)).cast("string"), 6, "0"), "0+$", "")
        return F.when(c.isNotNull(), F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac)))
    return c.cast("string")
