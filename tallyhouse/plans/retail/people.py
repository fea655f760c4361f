"""Generate the store chain's employees and members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import labels
from tallyhouse.functions.columns import label_position, format_serial_name
from tallyhouse.functions.draws import ValueRange
from tallyhouse.plans.retail.catalog import with_department
from tallyhouse.plans.retail.geography import CAPITAL_AREA, REGIONS
from tallyhouse.plans.retail.size import RetailSize, generate_base_rows
from tallyhouse.sources.files import count_rows
from tallyhouse.sources.schemas import feed, retail
from tallyhouse.sources.warehouse import Warehouse

# Weights in percent and monthly salaries in won, by role: store head, manager, sales staff and customer service.
ROLE_WEIGHTS = {"점장": 6, "매니저": 16, "판매": 60, "CS": 18}
SALARY_BANDS = {
    "점장": ValueRange(7_000_000, 30, 100_000),
    "매니저": ValueRange(4_500_000, 25, 80_000),
    "판매": ValueRange(2_800_000, 20, 60_000),
    "CS": ValueRange(2_600_000, 15, 50_000),
}

# Permanent, fixed-term and agency staff.
EMPLOYMENT_TYPES = ("정규", "계약", "파견")

# Members per thousand in each grade, highest grade first.
GRADE_WEIGHTS = {"디아너스": 30, "플래티넘": 100, "골드": 270, "우수": 600}


def employees(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate employees, assigned to departments round-robin, with salaries based on role."""
    df, rng = generate_base_rows(spark, "employee_id", size.employees)
    assignments = df.withColumns(
        {
            "department_id": size.in_departments.parent_of("employee_id"),
            "role": rng.weighted("emp_role", ROLE_WEIGHTS),
        }
    )
    return with_department(assignments, size).withColumns(
        {
            "emp_name": format_serial_name("사원", "employee_id", 4),
            "employment_type": rng.choice("emp_et", EMPLOYMENT_TYPES),
            "hire_date": rng.day("emp_hire", date(2012, 1, 1), 4900),
            "monthly_salary": rng.banded("emp_sal", "role", SALARY_BANDS),
        }
    )


def members(spark: SparkSession, size: RetailSize) -> DataFrame:
    """Generate members, mostly in lower grades, assigning 60% to the capital area and the rest uniformly across all regions."""
    df, rng = generate_base_rows(spark, "member_id", size.members)
    capital_region = rng.choice("mb_cap", CAPITAL_AREA)
    any_region = rng.key("mb_all", len(REGIONS))
    return df.withColumns(
        {
            "grade": rng.weighted("mb_grd", GRADE_WEIGHTS),
            "home_region_id": rng.skewed("mb_reg", 60, capital_region, any_region),
            "birth_year": rng.number("mb_by", 1955, 55),
            "gender": rng.choice("mb_g", labels.GENDERS),
            "joined_at": rng.day("mb_join", date(2018, 1, 1), 2900),
            "marketing_opt_in": rng.chance("mb_opt", 62).cast("tinyint"),
        }
    )


def build_retail_members(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Generate and write as many members as the feed has shoppers; return them with numeric grades (1 is highest)."""
    (shopper_count,) = count_rows(spark, source, feed.SHOPPERS)
    members_df = Warehouse(spark, target).replace(
        retail.MEMBERS, members(spark, RetailSize(members=shopper_count))
    )
    return members_df.withColumn(
        "grade", label_position("grade", GRADE_WEIGHTS)
    ).withColumnRenamed("grade", "grade_no")
