"""Metric label helpers. Null or empty values count as missing, and label order is ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    sort_array,
    transform,
    try_element_at,
    when,
)

from sensorweir.functions.columns import ColumnOrName, as_column, is_full_match


def label(name: str, labels: ColumnOrName = "labels") -> Column:
    """Return a label's value, or null if it is missing."""
    value = try_element_at(labels, lit(name))
    return when(value != "", value)


def label_matches(value: ColumnOrName, pattern: str) -> Column:
    """Check whether a label value fully matches `pattern`, treating a missing label as empty."""
    return is_full_match(coalesce(value, lit("")), pattern)


def drop_empty_labels(labels: ColumnOrName) -> Column:
    """Drop labels with null or empty values. A null map becomes an empty map."""
    non_empty_labels = map_filter(labels, lambda _, value: value != "")
    return coalesce(non_empty_labels, create_map().cast("map<string,string>"))


def merge_labels(overrides: ColumnOrName, defaults: ColumnOrName) -> Column:
    """Merge the non-empty labels of both maps, with `overrides` taking precedence."""
    remaining_defaults = map_filter(
        drop_empty_labels(defaults),
        lambda name, _: coalesce(try_element_at(overrides, name), lit("")) == "",
    )
    return map_concat(drop_empty_labels(overrides), remaining_defaults)


def format_label_entries(entries: ColumnOrName) -> Column:
    """Format an array of (key, value) structs as sorted, comma-separated `name=value` pairs."""
    pairs = transform(
        sort_array(entries),
        lambda entry: when(entry.value != "", concat(entry.key, lit("="), entry.value)),
    )
    return concat_ws(",", pairs)


def format_labels(labels: ColumnOrName = "labels") -> Column:
    """Format a label map as a canonical string, which with target and metric forms a series key."""
    return format_label_entries(map_entries(as_column(labels)))
