"""Data quality audits for the operational feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import labels
from tallyhouse.functions.rules import max_length, one_of
from tallyhouse.operators.audit import HEADER_TO_LINE_COLUMNS
from tallyhouse.operators.merge import union_all
from tallyhouse.plans.audits.datasets import (
    Dataset,
    find_key_violations,
    find_orphan_references,
    get_relations,
    summarize_rule_violations,
)
from tallyhouse.plans.marketplace.settlement import order_mismatches
from tallyhouse.plans.retail.settlement import MONEY_TOTAL_TYPE, sale_mismatches
from tallyhouse.sources.files import read_table, read_tables
from tallyhouse.sources.schemas import feed, marketplace
from tallyhouse.sources.table import Table

FACT_TABLES = (
    feed.WEB_ORDERS,
    feed.ORDER_ITEMS,
    feed.WEB_SESSIONS,
    feed.STORE_SALES,
    feed.SALE_ITEMS,
    feed.WATCH_HISTORY,
)

# Constraints that downstream reports and loads rely on but the source systems do not enforce.
EXPECTED_RULES = {
    feed.WEB_SESSIONS: [
        rule for rule in marketplace.SESSIONS.rules if rule.column != "session_id"
    ],
    feed.WEB_ORDERS: [
        one_of("order_status", labels.ORDER_STATUSES),
        one_of("channel", labels.STOREFRONTS),
    ],
    feed.ORDER_ITEMS: [one_of("item_status", labels.LINE_STATUSES)],
    feed.STORE_SALES: [one_of("sale_status", labels.LINE_STATUSES)],
    feed.TITLES: [max_length("title", 60)],
}


def _read_dataset(spark: SparkSession, source: str, tables: Iterable[Table]) -> Dataset:
    return {table: read_table(spark, source, table) for table in tables}


def audit_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate or null keys in the feed's fact tables."""
    return find_key_violations(_read_dataset(spark, source, FACT_TABLES))


def audit_orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key values with no parent row across all of the feed's relations."""
    dataset = _read_dataset(spark, source, feed.TABLES)
    return find_orphan_references(dataset, get_relations(dataset))


def audit_column_rules(spark: SparkSession, source: str) -> DataFrame:
    """Count the feed rows that violate each not-null, maximum length or allowed values rule."""
    return summarize_rule_violations(
        _read_dataset(spark, source, EXPECTED_RULES), EXPECTED_RULES
    )


def audit_header_totals(spark: SparkSession, source: str) -> DataFrame:
    """The orders and store sales whose stored totals differ from their lines, with both sets of figures."""
    orders = order_mismatches(
        *read_tables(spark, source, feed.WEB_ORDERS, feed.ORDER_ITEMS)
    )
    sales = sale_mismatches(
        *read_tables(spark, source, feed.STORE_SALES, feed.SALE_ITEMS)
    )
    return union_all(
        headers.select(
            lit(label).alias("source"),
            col(key_col).alias("header_id"),
            *(
                col(amount_col).cast(MONEY_TOTAL_TYPE)
                for pair in HEADER_TO_LINE_COLUMNS.items()
                for amount_col in pair
            ),
        )
        for label, key_col, headers in (
            ("web", "order_id", orders),
            ("store", "sale_id", sales),
        )
    )
