"""Generate stock snapshots and maintain the table of current stock per product."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    inline,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import map_label
from tallyhouse.operators.merge import latest_per_key, filter_new_or_updated
from tallyhouse.operators.numbering import with_positions
from tallyhouse.plans.retail.size import SNAPSHOTS_PER_PRODUCT, generate_base_rows
from tallyhouse.sources.files import read_table
from tallyhouse.sources.schemas import feed, retail
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.table import StorageLayout, Table, required
from tallyhouse.sources.warehouse import Warehouse

# Percentage of generated snapshots in which a product is nearly out of stock.
LOW_STOCK_PERCENT_BY_CATEGORY = {"FOOD": 25}
DEFAULT_LOW_STOCK_PERCENT = 10

SNAPSHOT_FIELDS = ("snapshot_id", "snapshot_date", "on_hand_qty", "safety_qty")

# Deduplication order: a product's latest snapshot is the one that sorts highest on these columns.
RECENCY_COLUMNS = ("snapshot_date", "snapshot_id", "entry_no")

CURRENT_STOCK = Table(
    "current_stock",
    required("product_id", "bigint"),
    required("snapshot_id", "bigint"),
    required("snapshot_date", "date"),
    required("on_hand_qty", "int"),
    required("safety_qty", "int"),
    required("at_risk", "boolean"),
    required("entry_no", "int"),
    filing=StorageLayout(blocks=1),
)


def generate_stock_snapshots(products_df: DataFrame) -> DataFrame:
    """Generate an average of 40 snapshots per product, each for a pseudorandom product and month of 2024."""
    indexed_df, product_count = with_positions(
        products_df.select("product_id", "store_id", "dept_category"), "product_id"
    )
    base_df, rng = generate_base_rows(
        products_df.sparkSession, "snapshot_id", product_count * SNAPSHOTS_PER_PRODUCT
    )
    assigned_df = base_df.withColumn(
        "position", rng.bucket("iv_pid", max(1, product_count))
    )
    is_low_stock = rng.chance(
        "iv_stk",
        map_label(
            "dept_category", LOW_STOCK_PERCENT_BY_CATEGORY, DEFAULT_LOW_STOCK_PERCENT
        ),
    )
    return assigned_df.join(indexed_df, "position").select(
        "snapshot_id",
        "store_id",
        "product_id",
        rng.month("iv_dt", date(2024, 1, 1), 12).alias("snapshot_date"),
        when(is_low_stock, rng.bucket("iv_low", 8))
        .otherwise(rng.number("iv_oh", 20, 180))
        .alias("on_hand_qty"),
        rng.number("iv_sf", 10, 20).alias("safety_qty"),
    )


def explode_snapshots(products_df: DataFrame) -> DataFrame:
    """Explode the ``snapshots`` array, keeping the array index as ``entry_no`` and dropping incomplete entries."""
    exploded_df = products_df.select(
        "product_id", posexplode("snapshots").alias("entry_no", "entry")
    )
    return exploded_df.select("product_id", "entry_no", "entry.*").dropna(
        subset=SNAPSHOT_FIELDS
    )


def get_latest_daily_snapshots(products_df: DataFrame) -> DataFrame:
    """Return one row per product and snapshot date, with the latest snapshot for that date.

    All of a product's snapshots are in one array, so they are deduplicated within the array to avoid a shuffle.
    """

    def to_sortable_struct(entry: Column, entry_no: Column) -> Column:
        fields = {name: entry[name] for name in SNAPSHOT_FIELDS} | {
            "entry_no": entry_no
        }
        sortable = struct(
            *(
                fields[name].alias(name)
                for name in (*RECENCY_COLUMNS, "on_hand_qty", "safety_qty")
            )
        )
        return when(reduce(and_, map(isnotnull, fields.values())), sortable)

    def is_latest_for_date(entry: Column, index: Column) -> Column:
        next_entry = get("snapshots", index + 1)
        return entry.isNotNull() & ~entry["snapshot_date"].eqNullSafe(
            next_entry["snapshot_date"]
        )

    sorted_df = products_df.withColumn(
        "snapshots", sort_array(transform("snapshots", to_sortable_struct))
    )
    return sorted_df.select(
        "*", inline(F.filter("snapshots", is_latest_for_date))
    ).drop("snapshots")


def merge_stock(warehouse: Warehouse, snapshots_df: DataFrame) -> None:
    """Upsert a batch with the output schema of ``explode_snapshots`` into ``CURRENT_STOCK``.

    Only snapshots newer than the stored ones are written, so the merge is idempotent and handles out-of-order batches.
    """
    warehouse.create(CURRENT_STOCK)
    with scratch_scope(), warehouse.run() as run:
        latest_df = materialize(
            latest_per_key(snapshots_df, CURRENT_STOCK.key, RECENCY_COLUMNS)
        )
        updates_df = filter_new_or_updated(
            latest_df,
            warehouse.read_keys(CURRENT_STOCK, latest_df),
            CURRENT_STOCK.key,
            RECENCY_COLUMNS,
        )
        run.upsert(
            CURRENT_STOCK,
            updates_df.withColumn("at_risk", col("on_hand_qty") < col("safety_qty")),
        )


def build_stock_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write monthly stock snapshots for the feed's store products."""
    snapshots_df = generate_stock_snapshots(
        read_table(spark, source, feed.STORE_PRODUCTS)
    )
    return Warehouse(spark, target).replace(retail.INVENTORY_SNAPSHOTS, snapshots_df)


def update_current_stock(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the feed's stock snapshots into the current stock table and return the full table."""
    warehouse = Warehouse(spark, target)
    merge_stock(
        warehouse, explode_snapshots(read_table(spark, source, feed.STORE_PRODUCTS))
    )
    return warehouse.read(CURRENT_STOCK).drop("entry_no")
