"""Column expressions shared by the operators. All are built-in Spark expressions."""

from castgraph.functions.columns import (
    iso_date,
    json_integer,
    json_number,
    valid_iso_date_text,
)

__all__ = ["iso_date", "json_integer", "json_number", "valid_iso_date_text"]
