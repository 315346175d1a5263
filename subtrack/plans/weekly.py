"""The weekly attribution job: extract, model, reconcile, snapshot and publish.

Run order for one run date ``R`` and environment (``dev`` or ``prod``):

1. build the extract of the window and fail, writing nothing, when it is empty;
2. compute the attribution report and stage the batch (report without
   removal effects, stamped ``_last_updated = R``) as a stored table, so every
   later step reads the same rows without recomputing them;
3. store the list of slices that could not be modelled, and why (never fatal);
4. reconcile Markov totals with raw orders; a discrepancy only sets the
   overall status to ``warning`` and never blocks the write;
5. write the CSV snapshot ``markov_attrkeydaily_R.csv``, replacing one left
   by an earlier attempt for the same ``R``;
6. delete the batch's (order_date, region) scope from the target and merge
   the batch on the four keys: the run adds its batch to the published table,
   in which the latest batch wins for each day and region.

Every step is a function of ``R`` and the inputs, and the batch counts only
once it is complete, so a run stopped after any step is simply started again:
the rerun recomputes the same batch, and adding it to a table that already
holds it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtrack.operators import checks as C
from subtrack.operators import publish as U
from subtrack.operators.paths import SLICE
from subtrack.plans.attribution import AttributionModel
from subtrack.plans.orders import RUN_DATE, OrderModel, lookback_start
from subtrack.sources.store import BatchTable, PublishedTable, new_run_root, write_single_csv
from subtrack.sources.tables import SCHEMAS, Tables

STEPS = ("extract", "stage", "skipped", "reconcile", "snapshot", "publish")
ENVIRONMENTS = ("dev", "prod")


class EmptyExtract(RuntimeError):
    """The attribution extract of a run has no rows; nothing is written."""


@dataclass
class WeeklyRun:
    run_date: str
    status: str
    extract_rows: int
    batch: DataFrame
    reconciliation: DataFrame | None
    skipped: DataFrame | None
    snapshot: str | None
    published: DataFrame | None


def snapshot_name(run_date: str) -> str:
    return f"markov_attrkeydaily_{run_date}.csv"


def batch_of(report: DataFrame, run_date: str) -> DataFrame:
    """The report as a publishable batch: no removal effects, stamped with the run date."""
    return report.drop("removal_effects").withColumn(
        "_last_updated", F.lit(run_date).cast("date")).select(*U.PUBLISHED_COLUMNS)


def published_table(spark: SparkSession, target_root: str, env: str,
                    seed_dir: str | None = None, scope: tuple[str, ...] = U.SCOPE_KEYS) -> PublishedTable:
    """The environment's published attribution table, seeded once from ``seed_dir``."""
    if env not in ENVIRONMENTS:
        raise ValueError(f"unknown environment {env!r}; expected one of {ENVIRONMENTS}")
    table = PublishedTable(spark, f"{target_root}/{env}/published_attribution", scope)
    if not table.exists() and seed_dir is not None:
        table.rebuild(Tables(spark, seed_dir).published_attribution.select(*U.PUBLISHED_COLUMNS))
    return table


def reconciliation(spark: SparkSession, tables_dir: str, report: DataFrame,
                   run_date: str = RUN_DATE, start: str = "rolling_35_day",
                   end: str | None = None) -> DataFrame:
    m = AttributionModel(spark, tables_dir, run_date, start, end)
    o = OrderModel(spark, tables_dir)
    raw = C.raw_monthly_orders(m.orders, o.winbacks, o.first_companion, m.start)
    return C.reconcile(C.attributed_monthly(report), raw)


def run_weekly_attribution(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                           start: str = "rolling_35_day", env: str = "dev",
                           target_root: str | None = None, seed_dir: str | None = None,
                           until: str = "publish", end: str | None = None) -> WeeklyRun:
    """Run the weekly job, optionally stopping after the step ``until``.

    ``start`` and ``end`` bound the days of the run. ``target_root`` holds the environments' published tables, staged batches
    and snapshots; ``seed_dir`` names a folder whose ``published_attribution``
    seeds a target that does not exist yet.
    """
    if until not in STEPS:
        raise ValueError(f"unknown step {until!r}; expected one of {STEPS}")
    root = target_root or new_run_root(spark, "weekly_attribution")
    m = AttributionModel(spark, tables_dir, run_date, start, end)
    extract_rows = m.store_extract()
    if extract_rows == 0:
        raise EmptyExtract(f"attribution extract for run {run_date} is empty")
    run = WeeklyRun(run_date, "ok", extract_rows, batch_of(m.report, run_date), None, None, None, None)
    if until == "extract":
        return run
    m.store_report()
    run.batch = BatchTable(spark, f"{root}/{env}/staged_batch/run_date={run_date}").rebuild(
        batch_of(m.report, run_date))
    if until == "stage":
        return run
    run.skipped = BatchTable(spark, f"{root}/{env}/skipped_slices/run_date={run_date}").rebuild(m.skipped)
    if until == "skipped":
        return run
    recon = C.review_outcomes(reconciliation(spark, tables_dir, run.batch, run_date, start, end))
    run.reconciliation = recon
    run.status = "warning" if recon.where("is_discrepancy").limit(1).count() else "ok"
    if until == "reconcile":
        return run
    run.snapshot = write_single_csv(run.batch, f"{root}/{env}/snapshots", snapshot_name(run_date))
    if until == "snapshot":
        return run
    run.published = published_table(spark, root, env, seed_dir or tables_dir).publish(run.batch)
    return run


def backfill_quarters(spark: SparkSession, tables_dir: str, target_root: str, run_date: str = RUN_DATE,
                      first: str = "2024-01-01", last: str = "2026-12-31", env: str = "dev") -> DataFrame:
    """Publish the batches of all quarters from ``first`` to ``last``, oldest first, and return the slices without a model.

    Every quarter is a run of its own, whose batch is complete before the next one starts;
    a backfill that stopped can begin again anywhere. A quarter without an extract publishes
    nothing. The skipped slices are stored with their run and never fail it.
    """
    target = published_table(spark, target_root, env, tables_dir)
    starts = pd.date_range(first, last, freq="QS").date
    skipped = []
    for start, next_start in zip(starts, [*starts[1:], pd.Timestamp(last).date() + dt.timedelta(1)]):
        end = next_start - dt.timedelta(1)
        m = AttributionModel(spark, tables_dir, run_date, str(start), str(end))
        if not m.store_extract():
            continue
        m.store_report()
        target.publish(batch_of(m.report, run_date))
        skipped.append(BatchTable(spark, f"{target_root}/{env}/skipped_slices/start={start}").rebuild(
            m.skipped_conversions.select(F.lit(start).alias("start_date"), F.lit(end).alias("end_date"), *SLICE,
                                         "reason", "converted")))
    schema = "start_date date, end_date date, order_date date, region string, mta_order_type string, reason string, converted long"
    return reduce(DataFrame.unionByName, skipped, spark.createDataFrame([], schema))


def run_with_status(spark: SparkSession, tables_dir: str, run_date: str, target_root: str,
                    start: str = "rolling_35_day", env: str = "dev", seed_dir: str | None = None,
                    end: str | None = None) -> WeeklyRun:
    """Run the weekly job and store one row about it beside the published table.

    A run without an extract leaves its row too, and then fails. Running a date
    again replaces its row.
    """
    run, empty = None, None
    try:
        run = run_weekly_attribution(spark, tables_dir, run_date, start, env, target_root, seed_dir, end=end)
        facts = (run.extract_rows, run.skipped.count(), run.status, run.batch.count(), run.published.count())
    except EmptyExtract as error:
        found = published_table(spark, target_root, env, seed_dir or tables_dir).read()
        empty, facts = error, (0, 0, None, 0, found.count())
    columns = (("extract_rows", "long"), ("skipped_slices", "long"), ("reconciliation_status", "string"),
               ("batch_rows", "long"), ("published_rows", "long"))
    rows = spark.range(1).select(
        F.lit(run_date).cast("date").alias("run_date"), lookback_start(run_date, start).alias("start_date"),
        *[F.lit(v).cast(t).alias(c) for (c, t), v in zip(columns, facts)])
    table = run_status_table(spark, target_root, env)
    if table.exists():
        rows = table.read().where(F.col("run_date") != F.lit(run_date).cast("date")).unionByName(rows)
    table.rebuild(rows)
    if empty is not None:
        raise empty
    return run


def run_status_table(spark: SparkSession, target_root: str, env: str) -> BatchTable:
    """One row per weekly run: sizes of its extract, batch and published table, and its status."""
    return BatchTable(spark, f"{target_root}/{env}/run_status")


# --- reports of the job ----------------------------------------------------------


def weekly_run_status(spark: SparkSession, tables_dir: str, run_dates: tuple[str, ...] = (
        "2026-12-28", "2027-01-04", "2027-01-11")) -> DataFrame:
    """Status rows of weekly runs that publish one after the other into the same table."""
    root = new_run_root(spark, "weekly_run_status")
    for run_date in run_dates:
        with suppress(EmptyExtract):
            run_with_status(spark, tables_dir, run_date, root)
    return run_status_table(spark, root, "dev").read()


def published_attribution_history(
        spark: SparkSession, tables_dir: str, runs: tuple[tuple[str, str, str | None], ...] = (
            ("2026-12-28", "2026-11-23", None), ("2026-12-28", "2026-11-23", None),
            ("2026-12-29", "2026-10-01", "2026-10-31"))) -> DataFrame:
    """Every version of the published table over ``runs`` (run date, first day, last day).

    Version 0 is the table before the first run. A run without an extract adds none.
    """
    root = new_run_root(spark, "attribution_history")
    versions = [(None, published_table(spark, root, "dev", tables_dir).read())]
    for run_date, start, end in runs:
        with suppress(EmptyExtract):
            run = run_weekly_attribution(spark, tables_dir, run_date, start, target_root=root, end=end)
            versions.append((run_date, run.published))
    return reduce(DataFrame.unionByName, [
        published.select(F.lit(k).cast("int").alias("version"), F.lit(run_date).cast("date").alias("run_date"),
                         *U.PUBLISHED_COLUMNS) for k, (run_date, published) in enumerate(versions)])


def weekly_channel_attribution(spark: SparkSession, tables_dir: str,
                               run_date: str = RUN_DATE) -> DataFrame:
    """Run the weekly job into a fresh target seeded from the folder; returns the batch."""
    return run_weekly_attribution(spark, tables_dir, run_date).batch


def attribution_backfill(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                         start: str = "2026-10-01") -> DataFrame:
    """Backfill from ``start``; returns the published table after the run."""
    return run_weekly_attribution(spark, tables_dir, run_date, start=start).published


def attribution_quarterly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the published table quarter by quarter and list the slices that no run could model."""
    return backfill_quarters(spark, tables_dir, new_run_root(spark, "quarterly_backfill"))


def attribution_snapshot_csv(spark: SparkSession, tables_dir: str,
                             run_date: str = RUN_DATE) -> DataFrame:
    """Write the batch's CSV snapshot and return the file's rows, read as text then typed."""
    run = run_weekly_attribution(spark, tables_dir, run_date, until="snapshot")
    types = {f.name: f.dataType for f in SCHEMAS["published_attribution"].fields}
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in U.PUBLISHED_COLUMNS])
    rows = (spark.read.option("header", True).option("enforceSchema", False)
            .schema(as_text).csv(run.snapshot))
    return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in U.PUBLISHED_COLUMNS])


def _merge_query(spark: SparkSession, tables_dir: str, run_date: str, how: str) -> DataFrame:
    run = run_weekly_attribution(spark, tables_dir, run_date, until="stage")
    scope = U.MERGE_KEYS if how == "upsert" else U.SCOPE_KEYS
    target = published_table(spark, new_run_root(spark, f"attribution_{how}"), "dev", tables_dir, scope)
    return target.publish(run.batch)


def attribution_upsert(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return _merge_query(spark, tables_dir, run_date, "upsert")


def attribution_replace_scope(spark: SparkSession, tables_dir: str,
                              run_date: str = RUN_DATE) -> DataFrame:
    return _merge_query(spark, tables_dir, run_date, "replace_scope")


def attribution_rerun_after_stop(spark: SparkSession, tables_dir: str,
                                 run_date: str = RUN_DATE) -> DataFrame:
    """A run stopped after its snapshot, started again, then run once more.

    The published table ends as one clean run leaves it, and the snapshot
    for the run date is the replaced single file.
    """
    root = new_run_root(spark, "weekly_attribution_rerun")
    run_weekly_attribution(spark, tables_dir, run_date, target_root=root, until="snapshot")
    run_weekly_attribution(spark, tables_dir, run_date, target_root=root)
    return run_weekly_attribution(spark, tables_dir, run_date, target_root=root).published


def attribution_review_outcomes(spark: SparkSession, tables_dir: str,
                                run_date: str = RUN_DATE) -> DataFrame:
    """Reconciliation rows with warnings and the overall status of the run's message."""
    m = AttributionModel(spark, tables_dir, run_date)
    m.store_extract()
    m.store_report()  # the reconciliation reads the report twice
    return C.review_outcomes(reconciliation(spark, tables_dir, m.report, run_date))
