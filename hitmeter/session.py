"""Spark sessions for the command line and for tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # A sum that overflows 64 bits must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "hitmeter",
    master: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(extra or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
