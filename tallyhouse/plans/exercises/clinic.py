"""Clinic queries: high-cost patients and visits, busy departments, top medications and unbooked doctors.

The retail feed has an equivalent data model, so the same queries apply to it: members map to patients, sales to
appointments, stores to doctors, districts to departments, and sale items to bills or prescriptions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse import labels
from tallyhouse.operators.compare import (
    above_average,
    groups_above_average,
    aggregate_with_zero_fill,
    filter_by_group_mean,
)
from tallyhouse.operators.lookup import skew_join
from tallyhouse.operators.matching import not_in, semi_join, without_match
from tallyhouse.operators.ranking import most_frequent
from tallyhouse.plans.questions import make_question
from tallyhouse.plans.retail.settlement import line_net_amount
from tallyhouse.sources.files import read_tables
from tallyhouse.sources.schemas import clinic, feed


def costly_patients(
    patients: DataFrame, appointments: DataFrame, billings: DataFrame
) -> DataFrame:
    """Return patients with at least one bill above the mean of all bills."""
    high_cost_appointments = semi_join(
        appointments, above_average(billings, "total_cost"), "appointment_id"
    )
    return semi_join(patients, high_cost_appointments, "patient_id")


def busy_departments(
    departments: DataFrame,
    doctors: DataFrame,
    appointments: DataFrame,
    statuses: tuple[str, ...] = (labels.COMPLETED,),
) -> DataFrame:
    """Return departments whose ``visit_count`` exceeds ``mean_count``. The mean includes departments with no visits."""
    visits = appointments.filter(col("status").isin(*statuses))
    doctor_counts = aggregate_with_zero_fill(
        doctors, visits, "doctor_id", visits=count("*")
    )
    department_counts = aggregate_with_zero_fill(
        departments, doctor_counts, "dept_id", visit_count=F.sum("visits")
    )
    return groups_above_average(department_counts, "visit_count", "mean_count")


def top_medication(medications: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Return the medications with the most prescriptions, regardless of prescription duration."""
    return most_frequent(
        medications, prescriptions, "medication_id", "prescription_count"
    )


def unbooked_doctors(doctors: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return doctors with no appointments. As in SQL NOT IN, a null appointment ``doctor_id`` yields no rows."""
    return not_in(
        doctors, "doctor_id", appointments.select("doctor_id"), spread_by="doctor_id"
    )


def costly_visits(
    billings: DataFrame, appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Return visits billed above the ``department_mean`` of their doctor's department."""
    billed_visits = billings.join(
        appointments.select("appointment_id", "doctor_id"), "appointment_id"
    )
    doctor_departments = doctors.select("doctor_id", "dept_id")
    with_department = skew_join(
        billed_visits,
        doctor_departments,
        "doctor_id",
        spread_by="appointment_id",
        origin=appointments,
    )
    visits = with_department.select("appointment_id", "dept_id", "total_cost")
    return filter_by_group_mean(
        visits,
        "dept_id",
        "total_cost",
        "above",
        mean_as="department_mean",
        spread_by="appointment_id",
    )


CLINIC_QUESTIONS = {
    "costly_patients": make_question(
        costly_patients, clinic.PATIENTS, clinic.APPOINTMENTS, clinic.BILLINGS
    ),
    "busy_departments": make_question(
        busy_departments, clinic.DEPARTMENTS, clinic.DOCTORS, clinic.APPOINTMENTS
    ),
    "top_medication": make_question(
        top_medication, clinic.MEDICATIONS, clinic.PRESCRIPTIONS
    ),
    "unbooked_doctors": make_question(
        unbooked_doctors, clinic.DOCTORS, clinic.APPOINTMENTS
    ),
    "costly_visits": make_question(
        costly_visits, clinic.BILLINGS, clinic.APPOINTMENTS, clinic.DOCTORS
    ),
}


def members_with_costly_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return shoppers with at least one sale item whose net amount is above the mean of all sale items."""
    shoppers, sales, sale_items = read_tables(
        spark, source, feed.SHOPPERS, feed.STORE_SALES, feed.SALE_ITEMS
    )
    charges = sale_items.select("sale_id", line_net_amount().alias("charge"))
    high_cost_sales = semi_join(sales, above_average(charges, "charge"), "sale_id")
    member_ids = high_cost_sales.select(col("member_id").alias("customer_id"))
    return semi_join(
        shoppers.select("customer_id", "customer_name"), member_ids, "customer_id"
    )


def busy_districts(spark: SparkSession, source: str) -> DataFrame:
    """Return districts with an above-average count of normal-status sales. The mean includes districts with none."""
    stores, sales = read_tables(spark, source, feed.STORES, feed.STORE_SALES)
    store_counts = aggregate_with_zero_fill(
        stores,
        sales.filter(col("sale_status") == labels.NORMAL),
        "store_id",
        sales=count("*"),
    )
    district_counts = store_counts.groupBy("district_id").agg(
        F.sum("sales").alias("sale_count")
    )
    return groups_above_average(district_counts, "sale_count", "mean_count")


def most_sold_store_product(spark: SparkSession, source: str) -> DataFrame:
    """Return the store product that appears in the most sale items, including ties."""
    products, sale_items = read_tables(
        spark, source, feed.STORE_PRODUCTS, feed.SALE_ITEMS
    )
    return most_frequent(
        products.select("product_id", "product_name"),
        sale_items,
        "product_id",
        "line_count",
    )


def stores_without_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return stores with no sales of any status."""
    stores, sales = read_tables(spark, source, feed.STORES, feed.STORE_SALES)
    return without_match(
        stores.select("store_id", "store_name", "opened_at"), sales, "store_id"
    )


def sales_above_district_mean(spark: SparkSession, source: str) -> DataFrame:
    """Return sales whose net amount is above the mean of all sales in their store's district."""
    stores, sales = read_tables(spark, source, feed.STORES, feed.STORE_SALES)
    with_district = skew_join(
        sales, stores.select("store_id", "district_id"), "store_id", spread_by="sale_id"
    )
    amounts = with_district.select("sale_id", "district_id", "net_amount")
    return filter_by_group_mean(
        amounts,
        "district_id",
        "net_amount",
        "above",
        mean_as="district_mean",
        spread_by="sale_id",
    )
