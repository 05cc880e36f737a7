"""Column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    from_json,
    lit,
    make_valid_utf8,
    sha2,
    transform,
)

from sensorweir.functions.columns import ColumnOrName, as_column
from sensorweir.llm.batches import SLICE_BYTES, iter_text_slices


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def text_bytes(text: ColumnOrName) -> Column:
    """Return the UTF-8 bytes of `text`, treating null as empty."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def slice_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` to size-limited slices of non-null texts."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(text_slice)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(apply_to_slices, return_type)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, however often `body` and its lambdas use it."""
    return transform(array(value), lambda x: body(x))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array as a single plan node; `lit` would create one node per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def sha256(value: ColumnOrName) -> Column:
    return sha2(as_column(value).cast("binary"), 256)
