"""Column expressions shared by the operators."""

from tillroll.functions.export import export_value, finite_or_null, sparse_item, timestamp_text, to_fixed_decimal
from tillroll.functions.keys import label_missing
from tillroll.functions.parsing import (
    text_to_double,
    text_to_whole_number,
    to_double,
    to_text,
    to_whole_number,
    trimmed,
)

__all__ = [
    "export_value",
    "finite_or_null",
    "label_missing",
    "sparse_item",
    "text_to_double",
    "text_to_whole_number",
    "timestamp_text",
    "to_double",
    "to_fixed_decimal",
    "to_text",
    "to_whole_number",
    "trimmed",
]
