"""Device analytics jobs that run on the readings archive."""

from pyspark.sql import DataFrame, SparkSession

from sensorweir.functions.clock import HOUR
from sensorweir.operators import devices
from sensorweir.operators.clustering import with_clusters
from sensorweir.operators.readings import device_events
from sensorweir.sources.tables import read_archive


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's activity and battery range per local day."""
    return devices.compute_daily_summary(read_archive(spark, data_dir))


def device_silences(
    spark: SparkSession, data_dir: str, hours: float = 6.0
) -> DataFrame:
    """Find long reporting gaps, including those of devices that never reported again."""
    return devices.find_reporting_gaps(
        device_events(read_archive(spark, data_dir)), hours * HOUR
    )


def forecast_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's current battery drain rate and the hours until the minimum level."""
    return devices.forecast_battery_depletion(
        device_events(read_archive(spark, data_dir))
    )


def cluster_device_activity(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster devices by the times of day at which they detect motion."""
    profiles = devices.build_activity_profiles(
        device_events(read_archive(spark, data_dir))
    )
    return with_clusters(profiles, list(devices.PROFILE_START_HOURS), clusters)
