"""Lightweight statistical profiles of key columns and salaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from tableguard.operators.joins import stack
from tableguard.plans.stores import open_source
from tableguard.staffing import pay
from tableguard.staffing.model import ALERT_SALARY, CATALOG, UPSTREAM_TABLES

PERCENTILES = (50, 90, 99)
# HyperLogLog sketches with 2 ** 14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14
# The rank error of an approximate percentile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000


def approx_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of each upstream key column, scanning each table once."""
    tables = open_source(spark, source)

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    def profile_table(name: str) -> DataFrame:
        column_stats = (
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                estimate_distinct(column).alias("approx_distinct"),
            )
            for column in tables[name].columns
            if column in CATALOG.id_columns
        )
        return (
            tables[name]
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )

    return stack(map(profile_table, UPSTREAM_TABLES.values()))


def approx_salary_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate salary percentiles per role, for reviewing pay levels and the alert threshold."""
    quantiles = [pct / 100 for pct in PERCENTILES]
    role_stats = (
        _load_employees_with_role(spark, source)
        .dropna(subset=["salary"])
        .groupBy("staff_role")
        .agg(
            count("*").alias("employee_count"),
            count_if(col("salary") > ALERT_SALARY).alias("above_threshold"),
            percentile_approx("salary", quantiles, PERCENTILE_ACCURACY).alias(
                "salaries"
            ),
        )
    )
    salary_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "salaries")
    return role_stats.select(
        "*", explode(salary_by_percentile).alias("pct", "approx_salary")
    ).select("staff_role", "pct", "employee_count", "above_threshold", "approx_salary")


def learn_role_pay(spark: SparkSession, source: str) -> DataFrame:
    """Predict salaries with a per-role least-squares regression of salary on weekly hours.

    Falls back to the role's mean salary when weekly hours are null or do not vary within the role.
    """
    employees = _load_employees_with_role(spark, source)
    hours = col("weekly_hours")
    salary = col("salary").cast("double")
    coefficients = (
        employees.dropna(subset=["salary", "weekly_hours"])
        .groupBy("staff_role")
        .agg(
            avg(hours).alias("mean_week"),
            avg(salary).alias("mean_salary"),
            when(F.min(hours) < F.max(hours), regr_slope(salary, hours)).alias("slope"),
        )
    )
    prediction = col("mean_salary") + zeroifnull(
        col("slope") * (hours - col("mean_week"))
    )
    # Safe to broadcast: there is at most one row for each of the three roles.
    return employees.join(broadcast(coefficients), "staff_role", "left").select(
        "emp_id", "staff_role", "salary", prediction.alias("expected_salary")
    )


def _load_employees_with_role(spark: SparkSession, source: str) -> DataFrame:
    tables = open_source(spark, source)
    return pay.with_role(tables["employee"], tables["department"], tables["project"])
