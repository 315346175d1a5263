"""Merging attribution batches into the published table.

Every run adds one batch. What the table holds follows from which batch is the latest:
for each day and region if a run replaces whole scopes, so that channels which vanished
leave nothing behind, or for each row key if it only updates and inserts rows. A batch
that is published twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGE_KEYS = ("order_date", "region", "mta_order_type", "unified_attribution_key")
SCOPE_KEYS = ("order_date", "region")
PUBLISHED_COLUMNS = ("order_date", "region", "mta_order_type", "unified_attribution_key",
                     "markov_conversions", "first_touch_conversions", "last_touch_conversions",
                     "linear_touch_conversions", "_last_updated")


def latest_rows(batches: DataFrame, scope: tuple[str, ...] = SCOPE_KEYS) -> DataFrame:
    """Rows of the highest ``batch`` for each value of ``scope`` (NULL equals NULL), without that number."""
    newest = F.max("batch").over(Window.partitionBy(*scope))
    return batches.withColumn("_newest", newest).where("batch = _newest").drop("batch", "_newest")
