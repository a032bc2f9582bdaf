"""Column expressions for identifiers and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace


def is_non_empty(column_name: str) -> Column:
    """Check that a string column is neither null nor empty. Whitespace-only values count as non-empty."""
    text = col(column_name)
    return text.isNotNull() & (text != "")


def strip_non_alphanumeric(text: Column | str) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return regexp_replace(text, "[^A-Za-z0-9]+", "")
