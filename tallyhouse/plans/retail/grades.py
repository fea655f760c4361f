"""Membership grade history (SCD Type 2), derived from members' purchases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_sub, isnotnull, lag, lead, lit

from tallyhouse import labels
from tallyhouse.functions.columns import first_match, coalesce_zero
from tallyhouse.functions.periods import truncate_to_day
from tallyhouse.operators.merge import union_all
from tallyhouse.plans.retail.settlement import MONEY_TOTAL_TYPE
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.table import Table, optional, required
from tallyhouse.sources.warehouse import Warehouse

# Minimum cumulative spend, in won, for each grade.
MINIMUM_SPENDS = {
    "WELCOME": 0,
    "GREEN": 1_000_000,
    "GOLD": 4_000_000,
    "BLACK": 10_000_000,
    "VIP": 30_000_000,
}

GRADE_HISTORY = Table(
    "member_grade_history",
    required("member_id", "bigint"),
    required("valid_from", "date"),
    optional("valid_to", "date"),
    required("grade_name", "string"),
    required("spend", MONEY_TOTAL_TYPE),
    key=["member_id", "valid_from"],
)


def build_grade_history(
    members: DataFrame, sales: DataFrame, grades: Mapping[str, int] = MINIMUM_SPENDS
) -> DataFrame:
    """Build each member's grade validity periods since signup, with the ``spend`` on the first day of each.

    Spend is the cumulative net amount of normal sales at the end of the day, including sales before signup. A member gets
    the highest grade whose threshold is met, or else the lowest, so refunds can cause a downgrade. The current period has
    a null ``valid_to``. Sales are aggregated by day before sorting, so the number of days bounds each window partition.
    """
    if not grades or len(set(grades.values())) < len(grades):
        raise ValueError(
            "there must be at least one grade, and each needs a minimum of its own"
        )
    eligible_sales = sales.filter(
        (col("sale_status") == labels.NORMAL) & isnotnull("member_id")
    )
    daily_spend = eligible_sales.groupBy(
        "member_id", truncate_to_day("sold_at").alias("valid_from")
    ).agg(F.sum("net_amount").alias("net"))
    signups = members.select("customer_id", "signup_at", lit(True)).toDF(
        "member_id", "valid_from", "joins"
    )

    window = Window.partitionBy("member_id").orderBy("valid_from")
    cumulative_cols = {
        "spend": coalesce_zero(F.sum("net").over(window)),
        "has_joined": bool_or("joins").over(window),
    }
    *higher_grades, lowest_grade = sorted(grades, key=grades.get, reverse=True)
    grade = first_match(
        ((col("spend") >= grades[name], name) for name in higher_grades), lowest_grade
    )
    with_grade = (
        union_all([daily_spend, signups])
        .withColumns(cumulative_cols)
        .filter("has_joined")
        .withColumn("grade_name", grade)
    )
    changes = with_grade.withColumn("before", lag("grade_name").over(window)).filter(
        "before IS DISTINCT FROM grade_name"
    )
    return GRADE_HISTORY.project(
        changes.withColumn("valid_to", date_sub(lead("valid_from").over(window), 1))
    )


def member_grade_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    grades: Mapping[str, int] = MINIMUM_SPENDS,
) -> DataFrame:
    """Build and write each member's grade history from their store purchases."""
    history = build_grade_history(
        *read_tables(spark, source, feed.SHOPPERS, feed.STORE_SALES), grades
    )
    return Warehouse(spark, target).replace(GRADE_HISTORY, history)
