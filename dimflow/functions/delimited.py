"""Field splitting for delimited text lines, with quoting as in RFC 4180.

A field that starts with the quote character and ends right before a separator (or the end
of the line) is quoted: the outer quotes are removed and a doubled quote stands for one
quote. Any other field is taken literally, spaces included.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_pattern(sep: str, quote: str) -> str:
    s, q = re.escape(sep), re.escape(quote)
    # Each field is matched together with the separator in front of it; the line is given a
    # leading separator so that every match is non-empty and empty fields are kept.
    # The quantifiers are possessive: the matcher keeps no state per character, however long a field.
    return f"{s}({q}(?:[^{q}]++|{q}{q})*+{q}(?={s}|$)|[^{s}]*+)"


def split_fields(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """The raw fields of a line as an array of strings, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep, quote)), 1)


def unquote_field(field: Column, quote: str = '"') -> Column:
    """Remove the outer quotes of a quoted field and undouble the quotes inside."""
    is_quoted = field.startswith(quote) & field.endswith(quote) & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(field)


def parse_fields(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """The parsed fields of a line: split on unquoted separators, then unquoted."""
    return F.transform(split_fields(line, sep, quote), lambda f: unquote_field(f, quote))
