"""Publish marketplace facts as flat tables for tools that do not support structs or arrays."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, posexplode

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.functions.periods import month_of
from tallyhouse.operators.merge import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.table import Table, optional, required
from tallyhouse.sources.warehouse import Warehouse


class FlatTable(NamedTuple):
    """A published table with the time and measure columns used for its monthly control totals."""

    table: Table
    time: str | None
    measure: str | None


def _top_level_table(name: str, nested_table: Table, *excluded_cols: str) -> Table:
    return Table(
        name,
        *(field for field in nested_table.fields if field.name not in excluded_cols),
    )


def _child_table(name: str, *key_cols: str, **column_types: str) -> Table:
    """Define a child table keyed by parent ID, plus position for array elements. Non-key columns are nullable."""
    fields = (optional(column, sql_type) for column, sql_type in column_types.items())
    return Table(
        name,
        *(required(column, "bigint") for column in key_cols),
        *fields,
        key=key_cols,
    )


TIMESTAMP_TYPE = "timestamp_ntz"
ORDERS = _top_level_table("orders", feed.WEB_ORDERS, "shipment", "redemption")
SHIPMENTS = _child_table(
    "shipments",
    "order_id",
    carrier="string",
    region="string",
    status="string",
    shipped_at=TIMESTAMP_TYPE,
    delivered_at=TIMESTAMP_TYPE,
    delay_days="int",
)
REDEMPTIONS = _child_table(
    "coupon_redemptions",
    "order_id",
    coupon_id="bigint",
    discount_applied="int",
    redeemed_at=TIMESTAMP_TYPE,
)
LINES = _top_level_table("order_items", feed.ORDER_ITEMS, "review", "return_requests")
REVIEWS = _child_table(
    "reviews",
    "order_item_id",
    rating="tinyint",
    has_photo="tinyint",
    created_at=TIMESTAMP_TYPE,
)
RETURNS = _child_table(
    "returns",
    "order_item_id",
    "entry_no",
    reason="string",
    requested_at=TIMESTAMP_TYPE,
    refund_amount="int",
    status="string",
)
SESSIONS = _top_level_table("sessions", feed.WEB_SESSIONS, "cart_status", "cart_lines")
CARTS = _child_table(
    "carts",
    "session_id",
    customer_id="bigint",
    cart_status="string",
    started_at=TIMESTAMP_TYPE,
)
CART_LINES = _child_table(
    "cart_items",
    "session_id",
    "entry_no",
    product_id="bigint",
    quantity="int",
    started_at=TIMESTAMP_TYPE,
)

FLAT_TABLES = (
    FlatTable(ORDERS, "ordered_at", "total_amount"),
    FlatTable(SHIPMENTS, "shipped_at", "delay_days"),
    FlatTable(REDEMPTIONS, "redeemed_at", "discount_applied"),
    FlatTable(LINES, None, "quantity"),
    FlatTable(REVIEWS, "created_at", "rating"),
    FlatTable(RETURNS, "requested_at", "refund_amount"),
    FlatTable(SESSIONS, "started_at", "duration_sec"),
    FlatTable(CARTS, "started_at", None),
    FlatTable(CART_LINES, "started_at", "quantity"),
)


def publish_flat_facts(
    warehouse: Warehouse, orders: DataFrame, order_items: DataFrame, sessions: DataFrame
) -> None:
    """Overwrite all nine tables in one run. Sessions are deduplicated; no other data cleaning is applied."""
    with scratch_scope(), warehouse.run() as run:
        distinct_sessions = materialize(sessions.distinct())
        carts = distinct_sessions.filter(isnotnull("cart_status"))
        dfs_by_table = {
            ORDERS: orders,
            SHIPMENTS: _flatten_struct(orders, "shipment", "order_id"),
            REDEMPTIONS: _flatten_struct(orders, "redemption", "order_id"),
            LINES: order_items,
            REVIEWS: _flatten_struct(order_items, "review", "order_item_id"),
            RETURNS: _explode_array(order_items, "return_requests", "order_item_id"),
            SESSIONS: distinct_sessions,
            CARTS: carts,
            CART_LINES: _explode_array(carts, "cart_lines", "session_id", "started_at"),
        }
        run_concurrently(
            run.spark,
            *(partial(run.replace, table, df) for table, df in dfs_by_table.items()),
        )


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return row counts and measure sums per table and month, reading Parquet directly as an external tool would."""

    def read_measures(
        table: Table, time_col: str | None, measure_col: str | None
    ) -> DataFrame:
        return spark.read.parquet(
            f"{root}/{table.name}", recursiveFileLookup=True
        ).select(
            lit(table.name).alias("table_name"),
            month_of(time_col or lit(None)).alias("month_start"),
            coalesce_zero(measure_col or lit(0)).cast("bigint").alias("measure"),
        )

    by_table_month = union_all(
        read_measures(*flat_table) for flat_table in FLAT_TABLES
    ).groupBy("table_name", "month_start")
    return by_table_month.agg(
        count("*").alias("row_count"), F.sum("measure").alias("measure_sum")
    )


def _flatten_struct(df: DataFrame, struct_col: str, *parent_cols: str) -> DataFrame:
    return df.filter(isnotnull(struct_col)).select(*parent_cols, f"{struct_col}.*")


def _explode_array(df: DataFrame, array_col: str, *parent_cols: str) -> DataFrame:
    exploded_df = df.select(
        *parent_cols, posexplode(array_col).alias("entry_no", "entry")
    )
    return _flatten_struct(exploded_df, "entry", *parent_cols, "entry_no")


def marketplace_dataset_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the feed's orders, order items and sessions as nine flat tables; return their monthly control totals."""
    warehouse = Warehouse(spark, target)
    publish_flat_facts(
        warehouse,
        *read_tables(
            spark, source, feed.WEB_ORDERS, feed.ORDER_ITEMS, feed.WEB_SESSIONS
        ),
    )
    return control_totals(spark, warehouse.root)
