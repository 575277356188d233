"""SparkSession configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM round trips per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid the delayed ACK latency that loopback TCP adds to every short Python task.
    "spark.python.unix.domain.socket.enabled": "true",
    # The JVM does not JIT-compile larger methods, and codegen on wide tables easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming jobs keep state for every key seen, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings and any overrides. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
