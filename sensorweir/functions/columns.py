"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, col, explode, lit

ColumnOrName = Column | str

_WHITESPACE = " \t\n\x0b\f\r"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into each filter that it pushes down, but it does not
    push filters through a generator.
    """
    return explode(array(expression))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace from `text`."""
    return btrim(text, lit(_WHITESPACE))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(anchor_pattern(pattern))
