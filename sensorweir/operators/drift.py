"""Detect schema drift between message payloads and the fixed reading schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    map_keys,
    map_values,
    reverse,
    transform,
    when,
)

from sensorweir.functions.columns import evaluate_once
from sensorweir.functions.payload import (
    JSON_TYPES,
    json_type,
    parse_tagged_fields,
    untagged,
)
from sensorweir.operators.joins import lookup_join
from sensorweir.session import checkpointed


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per topic, top-level field and JSON type, with first and last ingest times.

    An expected field absent from an object has type `missing`. A non-object payload is reported
    as a single null field of type `unreadable`. Messages are pre-aggregated by payload schema, so
    only a few rows need to be exploded.
    """
    members = col("members")
    schema_counts = (
        messages.select(
            "topic", "ingest_ts", evaluate_once(parse_tagged_fields("msg_value"))
        )
        .withColumnRenamed("col", "members")
        .groupBy(
            "topic",
            transform(map_keys(members), untagged).alias("names"),
            transform(map_values(members), json_type).alias("types"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("ingest_ts").alias("first_ts"),
            F.max("ingest_ts").alias("last_ts"),
        )
    )
    field = col("field")
    last_type = get(reverse("types"), array_position(reverse("names"), field) - 1)
    observed_type = when(field.isNull(), "unreadable").otherwise(
        coalesce(last_type, lit("missing"))
    )
    field_counts = (
        schema_counts.withColumn(
            "field", explode_outer(array_union("names", lit([*JSON_TYPES])))
        )
        .groupBy("topic", "field", observed_type.alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    schema_matches = [
        field.eqNullSafe(name) & (col("json_type") == expected_type)
        for name, expected_type in JSON_TYPES.items()
    ]
    return lookup_join(
        field_counts, checkpointed(messages.groupBy("topic").count()), ["topic"]
    ).select(
        "topic",
        "field",
        "json_type",
        greatest(*schema_matches).alias("expected"),
        "messages",
        (col("messages") / col("count")).alias("share"),
        "first_ts",
        "last_ts",
    )
