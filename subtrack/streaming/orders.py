"""Winback flags kept current while orders land as a stream.

Orders arrive in load order, some days after they were placed. A late order
that falls between two orders of a customer changes the later order's days
since the previous qualified order, its winback flag and its engagement
period. Each micro-batch therefore appends its qualified orders to a table of
landed orders, recomputes the winback flags of only the customers it touched
over their full landed history, and upserts those flags as revisions. Landed
orders are partitioned by a hash of the customer, so a micro-batch reads only
the partitions of its customers. The order lines are a static table, joined
with the new orders alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subtrack.operators.sequences import qualified_orders, winback_sequence
from subtrack.sources.tables import SCHEMAS
from subtrack.streaming.revisions import RevisionTable

WINBACK_KEYS = ("order_id",)
CUSTOMER_PARTS = 64  # each is a file in every micro-batch
_LANDED = ("order_id long, customer_id long, order_created_ts timestamp_ntz, order_created_date date, "
           "batch_id long, customer_part int")


def land_orders(landed: RevisionTable, batch: DataFrame, lines: DataFrame, batch_id: int,
                parts: int = CUSTOMER_PARTS) -> DataFrame:
    """Store the qualified orders of ``batch`` and return all landed orders of their customers."""
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")
    landed.append_batch(
        qualified_orders(batch, lines).select("order_id", "customer_id", "order_created_ts", "order_created_date",
                                              part.alias("customer_part"))
        .repartition(parts, "customer_part"), batch_id, "customer_part")  # one task a part, else each writes to all
    history = landed.history(_LANDED)
    touched = history.where(F.col("batch_id") == batch_id).select("customer_id", "customer_part").distinct()
    known = [r.customer_part for r in touched.select("customer_part").distinct().collect()]  # at most ``parts`` numbers
    return (history.where((F.col("batch_id") <= batch_id) & F.col("customer_part").isin(known))
            .join(touched.select("customer_id"), "customer_id", "left_semi").dropDuplicates(["order_id"]))


def winback_flag_stream(spark: SparkSession, source_dir: str, lines: DataFrame, state_dir: str,
                        table_dir: str, checkpoint_dir: str,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; it stops by itself once every available file is processed."""
    reader = spark.readStream.schema(SCHEMAS["shop_orders"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    orders = reader.parquet(source_dir)
    landed = RevisionTable(spark, f"{state_dir}/landed_orders", ("order_id",))
    flags = RevisionTable(spark, table_dir, WINBACK_KEYS)

    def revise(batch: DataFrame, batch_id: int) -> None:
        flags.append_batch(winback_sequence(land_orders(landed, batch, lines, batch_id)), batch_id)

    return (orders.writeStream.foreachBatch(revise)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_winback_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    return RevisionTable(spark, table_dir, WINBACK_KEYS).current().select(
        "order_id", "customer_id", "order_created_ts", "prior_qualified_order_id",
        "days_since_prior", "is_winback", "engagement_period")
