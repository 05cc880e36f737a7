"""Helpers for materializing intermediate tables, skew-safe joins and distributed ordering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    inline,
    lead,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from sensorweir.llm.columns import constant_array
from sensorweir.session import resolve_output_dir

# A key with fewer rows than this is not worth salting.
_MIN_ROWS_PER_SALT = 128
# Hash partitioning is only balanced if each partition receives several groups.
GROUPS_PER_PARTITION = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark, None)
    df.write.parquet(output_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(output_dir)


def salted_join_groups(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `groups`, salting skewed join keys.

    `groups` must be materialized, with one row per non-null key and its row count in `size`.

    A key with more rows than an average partition gets one salt per partition's worth of rows, and
    salts are assigned by input partition ID. There are always fewer skewed keys than partitions,
    which bounds the only broadcast. All other keys are joined without being split.
    """
    total_rows = groups.agg(F.sum("size")).first()[0] or 0
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, -(-total_rows // get_shuffle_partitions(df.sparkSession))
    )
    n_salts = ceil(col("size") / rows_per_salt).cast("int")
    skewed_keys = broadcast(
        groups.filter(col("size") > rows_per_salt).select(key, n_salts.alias("salts"))
    )
    salted = df.join(skewed_keys, key, "left").withColumn(
        "salt", spark_partition_id() % coalesce("salts", lit(1))
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.drop("salts").join(replicated_groups, [key, "salt"], how).drop("salt")


def with_next_value(
    df: DataFrame, key: str, tie_breaker: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the next row's `value_col`, ordered by the integer column `key`.

    The last row wraps around to the first. Null keys sort first, and rows with the same key are
    ordered by `tie_breaker` in a single task. Keys are range-partitioned into blocks by quantile.
    The rows at the start of each block are copied to the end of the previous block, so one shuffle
    is enough and no global window is needed.
    """
    sort_key = coalesce(col(key).cast("bigint"), lit(-(1 << 63)))
    bounds = _compute_range_bounds(df, sort_key)
    block_id = _block(sort_key, bounds)
    primary_assignment = struct(block_id.alias("block"), lit(False).alias("visiting"))
    prev_block_id = pmod(block_id - 1, lit(max(len(bounds), 1)))
    overlap_assignment = struct(
        prev_block_id.alias("block"), lit(True).alias("visiting")
    )
    is_block_start = get(constant_array(bounds, "bigint"), block_id) == sort_key
    assignments = when(
        is_block_start, array(primary_assignment, overlap_assignment)
    ).otherwise(array(primary_assignment))

    row = col("row")
    block_window = Window.partitionBy("block").orderBy(
        "visiting", row[key], row[tie_breaker]
    )
    return (
        df.drop(output_col)
        .select(struct("*").alias("row"), inline(assignments))
        .withColumn("following", lead(row[value_col]).over(block_window))
        .filter(~col("visiting"))
        .select("row.*", col("following").alias(output_col))
    )


def _compute_range_bounds(df: DataFrame, key: Column) -> list[int]:
    """Return the lower bounds of similarly sized key ranges, several per shuffle partition."""
    n_blocks = GROUPS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = constant_array(
        [block / n_blocks for block in range(n_blocks)], "double"
    )
    quantiles = (
        df.agg(percentile_approx(key, probabilities, 4 * n_blocks)).first()[0] or []
    )
    # Quantiles are computed as doubles, so a very large one may no longer equal an actual key.
    block_min_keys = df.groupBy(_block(key, sorted(set(quantiles)))).agg(F.min(key))
    return sorted(min_key for _, min_key in block_min_keys.collect())


def _block(value: Column, bounds: list[int]) -> Column:
    """Binary-search the ascending `bounds` for the index of the last bound <= `value`."""
    bounds_array = constant_array(bounds, "bigint")
    steps = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(
        constant_array(steps, "int"),
        lit(0),
        lambda idx, step: when(
            get(bounds_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )
