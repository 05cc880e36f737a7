"""Streaming window aggregations and the rates derived from them.

Totals are additive, so each batch appends partial aggregates and arbitrarily late rows are handled
without the state store. With a `watermark` such as "1 day", recent windows are kept in the state
store instead, and rows for older windows are dropped.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from sensorweir.functions.clock import DAY, MINUTE, to_micros
from sensorweir.functions.payload import payload_bytes
from sensorweir.operators import sends, traffic
from sensorweir.operators.joins import lookup_join
from sensorweir.operators.ordered import Ordering, with_lag, with_running_aggregate
from sensorweir.session import checkpointed, shuffling_into_at_most, task_slots
from sensorweir.sinks.batch_log import BatchLog, KeyedTable
from sensorweir.sinks.commit_log import CommitLog, new_folder_name
from sensorweir.streaming.control import StreamSpec
from sensorweir.streaming.live_table import LiveTable

_CLIENT_KEYS = ["topic", "client_id"]
_CLIENT_WINDOW_KEYS = [*_CLIENT_KEYS, "window_start"]
_SEND_COLUMNS = [*_CLIENT_KEYS, "ts", "is_error", "is_dropped", "delay_us"]
_SEND_TOTALS_SCHEMA = (
    "topic string, client_id string, window_start timestamp, msg_count bigint, "
    "error_count bigint, dropped_count bigint, total_delay_us bigint"
)


@dataclass(frozen=True, kw_only=True)
class _PartialTotals(BatchLog):
    keys: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._condensed(super().read(spark))

    def _condensed(self, df: DataFrame) -> DataFrame:
        return _sum_totals(df, self.keys)


class _WindowTotals(LiveTable):
    ts: str

    def __init__(
        self, path: str, schema: str, keys: Sequence[str], watermark: str | None
    ):
        self.watermark = watermark
        self.output_mode = "update" if watermark else "append"
        self.result = (KeyedTable if watermark else _PartialTotals)(
            path, schema, keys=keys
        )

    @abstractmethod
    def counted(self, stream: DataFrame) -> DataFrame:
        """Select the columns required by `totals`."""

    @abstractmethod
    def totals(self, df: DataFrame) -> DataFrame:
        """Compute sums per key and window for a batch or streaming DataFrame."""

    def start(self, stream: DataFrame, spec: StreamSpec) -> StreamingQuery:
        """Start with at most one state partition per core, as each writes files in every batch."""
        if not self.watermark:
            return super().start(stream, spec)
        with shuffling_into_at_most(
            stream.sparkSession, task_slots(stream.sparkSession)
        ):
            return super().start(stream, spec)

    def prepare(self, stream: DataFrame) -> DataFrame:
        df = self.counted(stream)
        return (
            self.totals(df.withWatermark(self.ts, self.watermark))
            if self.watermark
            else df
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.watermark:
            self.result.append(batch_id, self.totals(batch))
        elif not self.catch_up_state(batch, batch_id):
            self.result.upsert(batch_id, batch)


class ClientWindowStats(_WindowTotals):
    """Message rate, errors, drops and mean delay per topic, client ID and 10-second window."""

    ts = "ts"

    def __init__(self, path: str, watermark: str | None = None):
        super().__init__(path, _SEND_TOTALS_SCHEMA, _CLIENT_WINDOW_KEYS, watermark)

    def counted(self, stream: DataFrame) -> DataFrame:
        return stream.select(_SEND_COLUMNS)

    def totals(self, df: DataFrame) -> DataFrame:
        return sends.window_totals(df, _CLIENT_KEYS)

    def read(self, spark: SparkSession) -> DataFrame:
        return sends.window_rates(self.result.read(spark))


class SlidingTopicRates(_WindowTotals):
    """Message and byte rates per topic in 15-minute `ingest_ts` windows sliding every 5 minutes."""

    ts = "ingest_ts"

    def __init__(self, path: str, watermark: str | None = None):
        schema = "topic string, window_start timestamp, messages bigint, payload_bytes bigint"
        super().__init__(path, schema, ["topic", "window_start"], watermark)

    def counted(self, stream: DataFrame) -> DataFrame:
        return stream.select("topic", "ingest_ts", payload_bytes().alias("size"))

    def totals(self, df: DataFrame) -> DataFrame:
        return traffic.sliding_totals(df)

    def read(self, spark: SparkSession) -> DataFrame:
        return traffic.sliding_rates(self.result.read(spark))


class ClosedWindowStats(LiveTable):
    """Per-client 10-second window statistics, appended once the watermark finalizes the window.

    Sends with the same `delivered_at` arrive together, and batches must be in `delivered_at` order.
    After each delivery, the watermark advances to the maximum `ts` so far minus `lateness`. Spark's
    built-in watermark advances only between batches, so the dropped rows would depend on batch
    boundaries. The state kept between batches is the maximum event time and the open window totals.
    """

    def __init__(self, path: str, lateness: timedelta = MINUTE):
        self.result = BatchLog(f"{path}/closed", _SEND_TOTALS_SCHEMA)
        self._open_path = f"{path}/open"
        self._carried = CommitLog(self._open_path)
        self._closes_after = lateness + sends.REPORT_INTERVAL

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_SEND_COLUMNS, "delivered_at")

    def read(self, spark: SparkSession) -> DataFrame:
        return sends.window_rates(self.result.read(spark))

    def live_folders(self, spark: SparkSession) -> list[str]:
        """List the folders in use, including the prior state in case the last batch is replayed."""
        recent_ids = range(self._carried.next_id(spark))[-2:]
        folders = [
            self._carried.read(spark, batch_id)["folder"] for batch_id in recent_ids
        ]
        return [
            *super().live_folders(spark),
            *[f"{self._open_path}/{name}" for name in folders],
        ]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.result.has_batch(spark, batch_id):
            return
        prev_state = self._carried.read(spark, batch_id - 1) if batch_id else {}
        prev_max_us = lit(prev_state.get("latest_us")).cast("bigint")
        max_us = unix_micros(F.max("ts")).alias("latest_us")
        partials = checkpointed(
            sends.window_totals(batch, [*_CLIENT_KEYS, "delivered_at"], max_us)
        )

        closes_at = unix_micros("window_start") + to_micros(self._closes_after)
        is_late = closes_at <= greatest("seen_us", prev_max_us)
        on_time = (
            lookup_join(
                partials, _max_event_time_before_delivery(partials), ["delivered_at"]
            )
            .filter(~is_late.eqNullSafe(True))
            .drop("delivered_at", "latest_us", "seen_us")
        )
        if prev_state:
            folder = f"{self._open_path}/{prev_state['folder']}"
            on_time = on_time.unionByName(
                spark.read.schema(_SEND_TOTALS_SCHEMA).parquet(folder)
            )
        totals = _sum_totals(on_time, _CLIENT_WINDOW_KEYS)

        (latest_us,) = partials.agg(greatest(F.max("latest_us"), prev_max_us)).first()
        if self._carried.next_id(spark) == batch_id:
            name = new_folder_name(f"batch-{batch_id}")
            totals.filter(closes_at > latest_us).write.parquet(
                f"{self._open_path}/{name}"
            )
            self._carried.commit(
                spark, batch_id, {"folder": name, "latest_us": latest_us}
            )
        self.result.append(batch_id, totals.filter(closes_at <= latest_us))


def _max_event_time_before_delivery(partials: DataFrame) -> DataFrame:
    ordering = Ordering.by_time([], "delivered_at", DAY)
    deliveries = partials.groupBy("delivered_at").agg(
        F.max("latest_us").alias("latest_us")
    )
    lagged = with_lag(deliveries, ordering, previous_us="latest_us")
    running_max = with_running_aggregate(lagged, ordering, F.max, seen_us="previous_us")
    return checkpointed(running_max.select("delivered_at", "seen_us"))


def _sum_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(*sums)
