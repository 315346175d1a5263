"""Session settings the library is written for.

Timestamps are stored without a time zone and dates are days, so the session
runs in UTC. Adaptive execution is on: it coalesces small shuffle partitions,
splits skewed join partitions and turns a sort-merge join into a broadcast
join only once the materialised side has proved small at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for k, v in SETTINGS.items():
        if not k.startswith("spark.ui."):
            spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app: str = "subtrack") -> SparkSession:
    """A local session for development and tests."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", "8g"))
    for k, v in SETTINGS.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())
