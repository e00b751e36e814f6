"""Column expressions shared by the jobs."""

from dimflow.functions.columns import (
    blank_to_null_column,
    composite_key,
    from_epoch_millis,
    ingest_date_parts,
    int_from_text,
    null_safe_differs,
    text_of,
)
from dimflow.functions.delimited import parse_fields, split_fields, unquote_field

__all__ = [
    "blank_to_null_column",
    "composite_key",
    "from_epoch_millis",
    "ingest_date_parts",
    "int_from_text",
    "null_safe_differs",
    "parse_fields",
    "split_fields",
    "text_of",
    "unquote_field",
]
