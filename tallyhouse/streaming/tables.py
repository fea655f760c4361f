"""Streaming tables: order totals, the daily funnel, daily store revenue and the latest ratings.

Late-arriving rows must always be counted, so watermarks cannot be used to evict state. Only store revenue, with one
entry per store and day, is therefore kept in Spark's state store. The other streams would need an entry for
every order, session or rating, so they keep their state in warehouse tables instead. Those tables are partitioned
into blocks of bounded size, and each micro-batch reads and rewrites only the affected blocks.

Each public function takes a streaming DataFrame from any source and returns the running query; see
``start_merge_stream`` for ``interval``. Use a separate warehouse for each stream, since a warehouse supports only one
writer at a time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import coalesce_zero
from tallyhouse.functions.periods import truncate_to_day
from tallyhouse.operators.merge import (
    merge_increments,
    filter_by_keys,
    exclude_keys,
    latest_per_key,
    filter_new_or_updated,
    union_all,
)
from tallyhouse.plans.marketplace.settlement import (
    SETTLED_ORDERS,
    line_aggregates,
    update_order_totals,
)
from tallyhouse.plans.reports.facts import non_cancelled_sales
from tallyhouse.plans.reports.traffic import funnel_counts
from tallyhouse.plans.retail.settlement import MONEY_TOTAL_TYPE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.sizes import shuffled_if_many
from tallyhouse.sources.table import StorageLayout, Table, optional, required
from tallyhouse.sources.warehouse import Run, Warehouse
from tallyhouse.streaming.batches import (
    create_tables,
    reset_tables_if_no_checkpoint,
    start_merge_stream,
)

# The order line columns needed to compute order totals.
LINE_COLUMNS = ("order_id", "quantity", "unit_price", "item_discount", "item_status")

BLOCK_LAYOUT = StorageLayout(blocks=1)

ORDER_TOTALS = Table(
    "order_totals",
    *SETTLED_ORDERS.fields,
    required("line_count", "bigint"),
    filing=BLOCK_LAYOUT,
)

# Running line totals per order, including orders whose header has not arrived yet.
LINE_SUMS = Table(
    "order_line_sums",
    *(
        required(name, "bigint")
        for name in (
            "order_id",
            "line_count",
            "line_gross",
            "line_discount",
            "last_batch",
        )
    ),
    filing=BLOCK_LAYOUT,
)

ORDER_STATE_TABLES = (ORDER_TOTALS, LINE_SUMS)

COUNTED_SESSIONS = Table(
    "counted_sessions",
    required("session_id", "bigint"),
    required("first_batch", "bigint"),
    filing=BLOCK_LAYOUT,
)

DAILY_FUNNEL = Table(
    "daily_funnel",
    required("session_date", "date"),
    optional("channel", "string"),
    required("sessions", "bigint"),
    required("bounces", "bigint"),
    required("conversions", "bigint"),
    required("last_batch", "bigint"),
    key=["session_date", "channel"],
)

DAILY_STORE_REVENUE = Table(
    "daily_store_revenue",
    required("store_id", "bigint"),
    required("sale_date", "date"),
    optional("region_id", "bigint"),
    required("sale_count", "bigint"),
    required("guest_count", "bigint"),
    required("revenue", MONEY_TOTAL_TYPE),
    key=["store_id", "sale_date"],
)

LATEST_RATINGS = Table(
    "latest_ratings",
    required("user_id", "bigint"),
    required("content_id", "bigint"),
    required("watch_id", "bigint"),
    required("score", "int"),
    required("rated_date", "date"),
    key=["user_id", "content_id"],
    filing=BLOCK_LAYOUT,
)


def keep_order_totals(
    lines: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a copy of ``orders`` whose totals are incrementally updated from a stream of order lines.

    New orders are inserted as they arrive if ``orders`` is streaming, or at each startup if it is static. Lines may
    arrive before their order. Each order's line totals record the ``last_batch`` applied, making replays idempotent.
    """
    reset_tables_if_no_checkpoint(warehouse, ORDER_STATE_TABLES)
    events_df = lines.select(
        *LINE_COLUMNS, lit(None).cast(orders.schema).alias("order")
    )
    if orders.isStreaming:
        events_df = union_all(
            [events_df, orders.select("order_id", struct("*").alias("order"))]
        )
    else:
        _insert_new_orders(warehouse, orders)
    return start_merge_stream(
        events_df,
        warehouse,
        ORDER_STATE_TABLES,
        partial(_merge_orders, warehouse),
        interval,
    )


def _insert_new_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    """Insert orders that are not stored yet.

    Only IDs are compared against the full table; the insert itself costs the same as a batch of the new orders.
    """
    key = ORDER_TOTALS.key
    orders_df = SETTLED_ORDERS.project(orders)
    create_tables(warehouse, ORDER_STATE_TABLES)
    with scratch_scope(), warehouse.run() as run:
        existing_keys_df = warehouse.read(ORDER_TOTALS).select(*key)
        new_keys_df = materialize(
            exclude_keys(
                orders_df.select(*key),
                shuffled_if_many(existing_keys_df, existing_keys_df.count()),
                key,
            )
        )
        with_join_hint = partial(shuffled_if_many, count=new_keys_df.count())
        line_sums_df = warehouse.read_keys(LINE_SUMS, new_keys_df)
        run.upsert(
            ORDER_TOTALS,
            _with_totals(
                filter_by_keys(orders_df, with_join_hint(new_keys_df), key),
                with_join_hint(line_sums_df),
            ),
        )


def _merge_orders(
    warehouse: Warehouse, run: Run, batch: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch in which each row is either an order line or an order header in the ``order`` struct."""
    key = ORDER_TOTALS.key
    agg_exprs = line_aggregates()
    grouped = batch.groupBy("order_id", "order")
    incoming_df = materialize(
        grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    headers_df, existing_sums_df = warehouse.read_keys_of_each(
        ORDER_STATE_TABLES, incoming_df
    )
    with_join_hint = partial(shuffled_if_many, count=incoming_df.count())

    increments_df = incoming_df.filter(isnull("order")).select(
        *key, struct(*agg_exprs).alias("new")
    )
    should_apply = isnotnull("new") & (
        isnull("last_batch") | (col("last_batch") < batch_id)
    )
    total_exprs = {
        name: coalesce_zero(name) + when(should_apply, col("new")[name]).otherwise(0)
        for name in agg_exprs
    }
    line_sums_df = materialize(
        existing_sums_df.join(increments_df, key, "full")
        .withColumns(total_exprs | {"has_changed": should_apply})
        .drop("new")
    )
    changed_sums_df = (
        line_sums_df.filter("has_changed")
        .withColumn("last_batch", lit(batch_id))
        .select(*LINE_SUMS.columns)
    )

    batch_orders_df = SETTLED_ORDERS.project(
        incoming_df.filter(isnotnull("order")).select("order.*")
    )
    totals_df = _with_totals(
        union_all(
            [
                headers_df,
                exclude_keys(
                    batch_orders_df, with_join_hint(headers_df.select(*key)), key
                ),
            ]
        ),
        with_join_hint(line_sums_df),
    )
    run_concurrently(
        run.spark,
        lambda: run.upsert(LINE_SUMS, changed_sums_df),
        lambda: run.upsert(ORDER_TOTALS, totals_df),
    )


def _with_totals(headers_df: DataFrame, line_sums_df: DataFrame) -> DataFrame:
    totals_df = update_order_totals(
        headers_df.drop("line_count").join(line_sums_df, ORDER_TOTALS.key, "left")
    )
    return totals_df.withColumn("line_count", coalesce_zero("line_count")).select(
        *ORDER_TOTALS.columns
    )


def keep_daily_funnel(
    sessions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count sessions, bounces and conversions per day and channel.

    Each session records the batch it first appeared in, and each funnel row records the last batch applied, so
    duplicates and replayed batches are not double-counted.
    """
    state_tables = (DAILY_FUNNEL, COUNTED_SESSIONS)
    key = DAILY_FUNNEL.key

    def merge_batch(run: Run, batch: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            batch.distinct().withColumn("first_batch", lit(batch_id))
        )
        counted_df = warehouse.read_keys(COUNTED_SESSIONS, incoming_df).filter(
            col("first_batch") < batch_id
        )
        new_sessions_df = exclude_keys(incoming_df, counted_df, COUNTED_SESSIONS.key)

        def upsert_counts() -> None:
            existing_df = warehouse.read_keys(
                DAILY_FUNNEL,
                counts_df := materialize(funnel_counts(new_sessions_df, *key)),
            )
            updates_df = exclude_keys(
                merge_increments(existing_df, counts_df, key),
                existing_df.filter(col("last_batch") >= batch_id),
                key,
            )
            run.upsert(DAILY_FUNNEL, updates_df.withColumn("last_batch", lit(batch_id)))

        run_concurrently(
            run.spark,
            upsert_counts,
            lambda: run.upsert(
                COUNTED_SESSIONS, new_sessions_df.select(*COUNTED_SESSIONS.columns)
            ),
        )

    reset_tables_if_no_checkpoint(warehouse, state_tables)
    dated_sessions_df = sessions.filter(isnotnull("started_at")).select(
        "session_id",
        truncate_to_day("started_at").alias("session_date"),
        "channel",
        "is_bounce",
        "did_order",
    )
    return start_merge_stream(
        dated_sessions_df, warehouse, state_tables, merge_batch, interval
    )


def keep_store_revenue(
    sales: DataFrame,
    stores: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate non-cancelled sales per store and day. Sales from unknown stores are included with a null region.

    Update mode emits the full new total for each changed group, so replaying a batch is idempotent.
    """

    def merge_batch(run: Run, updates_df: DataFrame, batch_id: int) -> None:
        run.upsert(
            DAILY_STORE_REVENUE,
            updates_df.join(stores.select("store_id", "region_id"), "store_id", "left"),
        )

    totals_df = (
        non_cancelled_sales(sales)
        .groupBy("store_id", truncate_to_day("sold_at").alias("sale_date"))
        .agg(
            count("*").alias("sale_count"),
            count_if(isnull("member_id")).alias("guest_count"),
            F.sum("net_amount").alias("revenue"),
        )
    )
    return start_merge_stream(
        totals_df, warehouse, [DAILY_STORE_REVENUE], merge_batch, interval
    )


def keep_latest_ratings(
    viewings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest rating for each user and title.

    A stored rating is replaced only by a newer one, so stale rows, duplicates and replays have no effect.
    """
    key = LATEST_RATINGS.key
    order_by = ["rated_date", "watch_id"]

    def merge_batch(run: Run, batch: DataFrame, batch_id: int) -> None:
        latest_df = materialize(latest_per_key(batch, key, order_by))
        run.upsert(
            LATEST_RATINGS,
            filter_new_or_updated(
                latest_df, warehouse.read_keys(LATEST_RATINGS, latest_df), key, order_by
            ),
        )

    ratings_df = viewings.withColumn("rated_date", col("watch_date"))
    return start_merge_stream(
        ratings_df.select(*LATEST_RATINGS.columns).dropna(),
        warehouse,
        [LATEST_RATINGS],
        merge_batch,
        interval,
    )
