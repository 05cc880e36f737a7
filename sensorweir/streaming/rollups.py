"""One-minute rollups of all metric series, updated incrementally from a stream of samples."""

from pyspark.sql import DataFrame

from sensorweir.functions.clock import MINUTE, periods_since_epoch
from sensorweir.operators import series
from sensorweir.sinks.batch_log import BatchLog, KeyedTable
from sensorweir.streaming.live_table import LiveTable

_SERIES_KEY_SCHEMA = "target_id bigint, metric string, series string"


class MetricRollups(LiveTable):
    """Count, minimum, maximum, sum and last value per series and minute.

    A late sample may duplicate or replace one that was already aggregated, so rollups cannot be
    updated additively. Samples are stored clustered by minute, and each batch recomputes only
    the affected (series, minute) pairs.
    """

    def __init__(self, path: str):
        self.points = BatchLog(
            f"{path}/points",
            f"{_SERIES_KEY_SCHEMA}, ts timestamp, value double, minute bigint",
            cluster_by="minute",
        )
        self.result = KeyedTable(
            f"{path}/rollups",
            f"{_SERIES_KEY_SCHEMA}, minute_start timestamp, samples bigint, min_value double, "
            "max_value double, sum_value double, last_value double",
            keys=[*series.SERIES_KEYS, "minute_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return series.finite_samples(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.points.append(
            batch_id, batch.withColumn("minute", periods_since_epoch("ts", MINUTE))
        )
        added = self.points.read_batch(batch.sparkSession, batch_id)
        affected = self.points.read_matching(
            added.select(*series.SERIES_KEYS, "minute").distinct()
        )
        self.result.upsert(
            batch_id, series.minute_rollups(series.max_per_timestamp(affected))
        )
