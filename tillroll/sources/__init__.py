"""Sales sources: catalog tables and landed CSV exports."""

from tillroll.sources.readers import (
    NoSourceError,
    read_table,
    scan_catalog_table,
    scan_csv_inferred,
    scan_csv_strings,
    scan_with_fallback,
)

__all__ = [
    "NoSourceError",
    "read_table",
    "scan_catalog_table",
    "scan_csv_inferred",
    "scan_csv_strings",
    "scan_with_fallback",
]
