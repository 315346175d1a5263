"""Streaming ingestion of marketing touches and daily touch counts per source.

Touches arrive as parquet files in delivery order; some arrive days late and
some are delivered twice as exact copies. Both jobs keep their progress in a
checkpoint folder, so a stopped stream restarts where it left off without
losing or repeating rows.

State stays bounded: duplicates are dropped within a 14-day event-time
watermark, which callers may widen, and the daily counts are kept per (day,
source). A touch dated after its own delivery counts as of its delivery, so a wrong
future date cannot move the watermark past good rows. ``late_rows`` tells how many
rows a run left out for being older than the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subtrack.sources.tables import SCHEMAS
from subtrack.streaming.revisions import RevisionTable

LATENESS = "14 days"
COUNT_KEYS = ("event_occurred_date", "attribution_source_sk")
# Every micro-batch loads and stores each partition of the state, however few rows it has.
STATE_PARTITIONS = 24


@contextmanager
def state_partitions(spark: SparkSession, most: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams started for the first time inside keep their state in at most ``most`` partitions.

    A stream takes the session's settings over when it starts, and its checkpoint keeps the number.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def touch_stream(spark: SparkSession, source_dir: str,
                 files_per_trigger: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """Touch files read as a stream with the declared schema and an event-time watermark."""
    reader = spark.readStream.schema(SCHEMAS["touches"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Watermarks need a zoned timestamp; in a UTC session the cast keeps the instant.
    return (reader.parquet(source_dir)
            .withColumn("_event_time", F.least("event_occurred_ts", "received_ts").cast("timestamp"))
            .withWatermark("_event_time", lateness))


def late_rows(query: StreamingQuery) -> int:
    """Rows that the batches in the query's recent progress dropped as older than the watermark."""
    return sum(op["numRowsDroppedByWatermark"]
               for batch in query.recentProgress for op in batch["stateOperators"])


def ingest_touches(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   files_per_trigger: int | None = None,
                   lateness: str = LATENESS) -> StreamingQuery:
    """Append each distinct touch once to the touch table.

    The file sink records committed batches in its own log, so together with
    the checkpoint a restart neither loses nor repeats a row.
    """
    deduped = (touch_stream(spark, source_dir, files_per_trigger, lateness)
               .dropDuplicatesWithinWatermark(["touch_id"]).drop("_event_time"))
    with state_partitions(spark):
        return (deduped.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start(table_dir))


def read_touch_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["touches"]).parquet(table_dir)


def daily_source_counts(spark: SparkSession, source_dir: str, table_dir: str,
                        checkpoint_dir: str, files_per_trigger: int | None = None
                        ) -> list[StreamingQuery]:
    """Start the two count streams: distinct touches and distinct web ids per day and source.

    Each stream deduplicates on its own key within the watermark and keeps a
    running count per (day, source); every micro-batch appends the counts it
    changed to a revision table, whose latest revision per key is the current
    count. Late touches therefore revise the count of their day.
    """
    touches = (touch_stream(spark, source_dir, files_per_trigger)
               .dropDuplicatesWithinWatermark(["touch_id"])
               .groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("touches")))
    people = (touch_stream(spark, source_dir, files_per_trigger)
              .dropDuplicatesWithinWatermark([*COUNT_KEYS, "person_id"])
              .groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("people")))
    queries = []
    for name, df in (("touches", touches), ("people", people)):
        revisions = RevisionTable(spark, f"{table_dir}/{name}", COUNT_KEYS)
        with state_partitions(spark):
            queries.append(df.writeStream.outputMode("update")
                           .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                           .foreachBatch(revisions.append_batch)
                           .trigger(availableNow=True).start())
    return queries


def read_daily_source_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts: the latest revision of each measure, paired on (day, source)."""
    t = RevisionTable(spark, f"{table_dir}/touches", COUNT_KEYS).current()
    p = RevisionTable(spark, f"{table_dir}/people", COUNT_KEYS).current()
    p = p.select(*[F.col(k).alias(f"_p_{k}") for k in COUNT_KEYS], "people")
    cond = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in COUNT_KEYS]
    j = t.join(p, cond, "full")
    return j.select(*[F.coalesce(F.col(k), F.col(f"_p_{k}")).alias(k) for k in COUNT_KEYS],
                    F.coalesce("touches", F.lit(0)).cast("long").alias("touches"),
                    F.coalesce("people", F.lit(0)).cast("long").alias("people"))
