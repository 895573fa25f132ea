"""Dimension tables for the marketplace star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_format,
    datediff,
    dayname,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    month,
    monthname,
    quarter,
    weekofyear,
    when,
    year,
)

from smeltery.functions.dates import date_key, is_weekend
from smeltery.functions.keys import surrogate_key
from smeltery.sources.raw import days

FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2025, 12, 30)
ACTIVE_MONTHS = 12


def customer(customers: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Build the dimension of customers with orders, including order history and activity status."""
    order_history = orders.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"),
        count("*").alias("total_orders"),
    )
    is_active = col("last_order_date") >= add_months(lit(as_of), -ACTIVE_MONTHS)
    return customers.join(order_history, "customer_id").select(
        surrogate_key("customer_id").alias("customer_key"),
        "*",
        datediff("last_order_date", "first_order_date").alias("customer_tenure_days"),
        when(is_active, "Active").otherwise("Inactive").alias("customer_status"),
    )


def calendar(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension: one row per day, with ISO weeks and day of week (Sunday = 0)."""
    day = col("date_day")
    return days(spark, first, last).select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        (dayofweek(day) - 1).alias("day_of_week"),
        dayname(day).alias("day_name"),
        monthname(day).alias("month_name"),
        weekofyear(day).alias("week_of_year"),
        is_weekend(day).alias("is_weekend"),
        date_format(day, "'Q'q").alias("quarter_name"),
    )


def product(products: DataFrame) -> DataFrame:
    """Build the product dimension. Volume is computed from the rounded length, height and width."""
    volume = expr("product_length_cm * product_height_cm * product_width_cm").cast(
        "double"
    )
    return (
        products.drop("is_uncategorized", "has_outlier_dimensions")
        .withColumn("product_volume_cm3", volume)
        .select(surrogate_key("product_id").alias("product_key"), "*")
    )


def seller(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension, including addresses."""
    return sellers.select(surrogate_key("seller_id").alias("seller_key"), "*")


def geolocation(places: DataFrame) -> DataFrame:
    """Build the geolocation dimension: ZIP prefixes with city, state and coordinates."""
    key = surrogate_key(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"
    )
    return places.drop("geolocation_city_original", "duplicate_count").select(
        key.alias("geolocation_key"), "*"
    )
