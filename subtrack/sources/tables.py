"""Declared schemas of the raw input tables and a schema-checked reader.

Every job reads its inputs through :func:`load_table`, which compares the
file's own schema (a footer read, no data scan) with the declared one and
fails on any difference in column names or types. Reading with the declared
schema keeps column pruning and filter pushdown intact at the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_F = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customer_accounts": _schema(
        ("customer_id", _L), ("unified_region", _S), ("signup_ts", _TS),
        ("acquisition_channel", _S), ("time_zone", _S)),
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_created_ts", _TS),
        ("order_created_date", _D), ("unified_region", _S), ("sales_channel", _S),
        ("order_total", _F), ("currency", _S), ("financial_status", _S),
        ("source_name", _S), ("loaded_ts", _TS)),
    "order_lines": _schema(
        ("order_id", _L), ("order_line_id", _L), ("product_variant_id", _L),
        ("product_title", _S), ("flavor", _S), ("line_item_purchase_type", _S),
        ("is_qualified_product", _B), ("is_core", _B), ("is_companion", _B),
        ("is_full_size_core", _B), ("is_full_size_companion", _B),
        ("quantity", _I), ("line_price", _F)),
    "subscription_actions": _schema(
        ("action_id", _L), ("customer_id", _L), ("subscription_id", _L),
        ("product_variant_id", _L), ("action", _S), ("order_type", _S),
        ("action_created_ts", _TS), ("action_source", _S), ("note", _S)),
    "identity_links": _schema(
        ("customer_id", _L), ("person_id", _L), ("first_seen_ts", _TS),
        ("link_source", _S)),
    "touches": _schema(
        ("touch_id", _L), ("person_id", _L), ("event_occurred_ts", _TS),
        ("event_occurred_date", _D), ("attribution_source_sk", _S),
        ("unified_attribution_key", _S), ("marketing_channel", _S),
        ("campaign_code", _S), ("received_ts", _TS)),
    "attribution_sources": _schema(
        ("attribution_source_sk", _S), ("source_name", _S), ("channel_group", _S),
        ("is_paid", _B), ("valid_from", _D)),
    "web_journeys": _schema(
        ("journey_id", _L), ("person_id", _L), ("journey_start_ts", _TS),
        ("order_id", _L), ("device_type", _S), ("landing_page", _S)),
    "order_touchpaths": _schema(
        ("order_id", _L), ("mta_order_type", _S),
        ("unified_attribution_key_touchpoints", _S),
        ("marketing_channel_touchpoints", _S), ("touchpoint_count", _I),
        ("collected_ts", _TS)),
    "open_touchpaths": _schema(
        ("person_id", _L), ("last_touch_date", _D),
        ("unified_attribution_key_touchpoints", _S),
        ("marketing_channel_touchpoints", _S), ("touchpoint_count", _I)),
    "status_history": _schema(
        ("customer_id", _L), ("subscription_id", _L), ("status", _S),
        ("start_date", _D), ("end_date", _D), ("updated_ts", _TS)),
    "published_attribution": _schema(
        ("order_date", _D), ("region", _S), ("unified_attribution_key", _S),
        ("mta_order_type", _S), ("markov_conversions", _F),
        ("first_touch_conversions", _F), ("last_touch_conversions", _F),
        ("linear_touch_conversions", _F), ("_last_updated", _D)),
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry its declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema; "
            f"missing or retyped {missing}, unexpected {extra}")


def load_table(spark: SparkSession, tables_dir: str, name: str,
               verify: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``verify`` the file's footer schema must equal the declared one,
    so a renamed or retyped column fails the job instead of reading NULLs.
    """
    declared = SCHEMAS[name]
    path = table_path(tables_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, tables_dir: str, verify: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.tables_dir, name, self.verify)
        return self._cache[name]
