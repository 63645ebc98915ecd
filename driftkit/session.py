"""A Spark session configured for driftkit's jobs.

Clusters bring their own session; this helper is for running the jobs from a
command line or a notebook with sensible settings: adaptive execution (which
coalesces small shuffle partitions, switches joins to broadcast from measured
sizes and splits skewed join keys), UTC timestamps and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "driftkit", **conf: str) -> SparkSession:
    """Get or create a session with driftkit's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
