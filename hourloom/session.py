"""Spark session setup and the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Broadcast based on AQE runtime statistics only. Spark's static size estimate for a few columns
# of a wide, highly compressed roster can be 100x too low.
_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# Split skewed join keys across tasks, even if that requires an extra shuffle.
_SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Streaming state never expires, so store it on disk with RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Let a task write two years of monthly partitions without first sorting its rows by month.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "24"}

# Results do not depend on any of these.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **WRITE_SETTINGS,
    **STATE_SETTINGS,
}

# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    # Recording the Python call site of each expression dominates planning time on wide sheets.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when using `spark-submit`.

    `settings`, cluster configuration and `--conf` take precedence over the recommended settings.
    """
    builder = SparkSession.builder.appName("hourloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return configure_safe_joins(spark)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any `settings` that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_safe_joins(spark: SparkSession) -> SparkSession:
    """Force skew join optimization and base automatic broadcasts on runtime statistics only.

    Called by the table readers and join helpers. Explicit user settings are preserved.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        set_defaults(spark, _BROADCAST_SETTINGS)
    set_defaults(spark, _SKEW_SETTINGS)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
