"""Standalone queries that compute each marketplace table or report from a folder of raw tables.

Table queries write to scratch storage with the same layout and audit columns as a full build, then
read the table back and return it without the audit columns. Views and KPIs are computed on read.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date, zeroifnull

from smeltery.operators.quality import check_expectations, run_checks
from smeltery.plans.outcomes import raise_on_failure
from smeltery.plans.warehouse import DEFAULT_AS_OF
from smeltery.retail import bronze, expectations, orders
from smeltery.retail.warehouse import open_warehouse
from smeltery.sources.raw import Reader
from smeltery.sources.tables import materialize_table

# Output-to-source column mapping for each dimension in the ``keyed_dimensions`` union.
_KEYED_DIMENSIONS = {
    "product": {
        "natural_id": "product_id",
        "category": "product_category_name",
        "volume_cm3": "product_volume_cm3",
    },
    "seller": {
        "natural_id": "seller_id",
        "zip_code_prefix": "seller_zip_code_prefix",
        "city": "seller_city",
        "state": "seller_state",
    },
    "geolocation": {
        "natural_id": "geolocation_zip_code_prefix",
        "zip_code_prefix": "geolocation_zip_code_prefix",
        "city": "geolocation_city",
        "state": "geolocation_state",
    },
}


def warehouse_build(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build every table, register the views and return counts for the stored tables."""
    warehouse = open_warehouse(spark, folder, as_of, target)
    raise_on_failure(warehouse.build())
    return warehouse.inventory("order_id", "distinct_orders")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one standardised row per customer."""
    return _materialize_table(spark, folder, "silver_customers")


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one location and its coordinates per ZIP prefix."""
    return _materialize_table(spark, folder, "silver_geolocation")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one valid row per order and item number."""
    return _materialize_table(spark, folder, "silver_order_items")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with standardised types, excluding invalid and outlier amounts."""
    return _materialize_table(spark, folder, "silver_payments")


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each review."""
    return _materialize_table(spark, folder, "silver_reviews")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one complete and consistent row per order."""
    return _materialize_table(spark, folder, "silver_orders")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with English category names and imputed, clamped measurements."""
    return _materialize_table(spark, folder, "silver_products")


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers with a valid address, deduplicated by ID and by ZIP prefix."""
    return _materialize_table(spark, folder, "silver_sellers")


def order_rejects(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the rejected raw order rows and return the rejection reason for each."""
    rejected_df = orders.get_rejected_orders(
        bronze.from_folder(spark, folder)("orders")
    )
    return materialize_table(rejected_df, target, "order_rejects").select(
        "order_id", "reason", "delivery_time_days"
    )


def dim_customer(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return customers with their order history and activity status."""
    return _materialize_table(spark, folder, "dim_customer", as_of)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension joined with daily order counts."""
    warehouse = open_warehouse(spark, folder, DEFAULT_AS_OF)
    daily_orders_df = (
        warehouse.compute("silver_orders")
        .groupBy(to_date("order_purchase_timestamp").alias("date_day"))
        .agg(count("*").alias("order_count"))
    )
    calendar_df = warehouse.store("dim_date")
    return calendar_df.join(daily_orders_df, "date_day", "left").select(
        *calendar_df.columns, zeroifnull("order_count").alias("order_count")
    )


def keyed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product, seller and geolocation dimensions and union them into a common schema."""
    warehouse = open_warehouse(spark, folder, DEFAULT_AS_OF)
    raise_on_failure(warehouse.build([f"dim_{name}" for name in _KEYED_DIMENSIONS]))
    dimension_dfs = [
        warehouse.read(f"dim_{name}").select(
            lit(name).alias("dimension"),
            col(f"{name}_key").alias("surrogate_key"),
            *(col(column).alias(alias) for alias, column in column_mapping.items()),
        )
        for name, column_mapping in _KEYED_DIMENSIONS.items()
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dimension_dfs
    ).select(
        *"dimension natural_id surrogate_key category zip_code_prefix city state volume_cm3".split()
    )


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return price, freight, payment and margin per order, product and seller."""
    return _materialize_table(spark, folder, "fact_sales").drop("order_month")


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with their installment amounts."""
    return _materialize_table(spark, folder, "fact_payments")


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with response time and sentiment."""
    return _materialize_table(spark, folder, "fact_reviews")


def fact_logistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duration of each fulfillment stage for every delivered order."""
    return _materialize_table(spark, folder, "fact_logistics").drop(
        "order_approved_at", "order_delivered_carrier_date"
    )


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return estimated versus actual delivery per order."""
    return _view(spark, folder, "delivery_performance")


def sales_orders_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales denormalised with customer, seller, product, delivery and review columns."""
    return _view(spark, folder, "sales_orders_wide")


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, units, price, review score and margin per product."""
    return _view(spark, folder, "product_performance").select(
        "product_id",
        "product_name",
        "total_sales",
        "total_units_sold",
        "avg_selling_price",
        "avg_review_score",
        "contribution_margin_per_product",
    )


def review_score_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review with the total negative and positive review counts."""
    return _view(spark, folder, "review_score_analysis")


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, revenue, on-time delivery rate and review score per seller."""
    return _view(spark, folder, "seller_performance").drop("seller_key")


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, units, rating and margin per category."""
    return _view(spark, folder, "category_performance")


def customer_360(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return spending, delivery time, review score and segment per customer."""
    return _view(spark, folder, "customer_360", as_of).drop(
        "customer_key", "customer_city", "first_order_date", "last_order_date"
    )


def kpi_customers(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return customer KPIs: activity, churn, lifetime value and segments."""
    return _view(spark, folder, "kpi_customers", as_of)


def kpi_logistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistics KPIs: delivery time, on-time rate and delays."""
    return _view(spark, folder, "kpi_logistics")


def kpi_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return product KPIs: best sellers, top category, ratings and unsold products."""
    return _view(spark, folder, "kpi_products")


def kpi_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return review KPIs: score distribution, sentiment and response time."""
    return _view(spark, folder, "kpi_reviews")


def kpi_sales(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return sales KPIs: revenue, growth, margin and freight share."""
    return _view(spark, folder, "kpi_sales", as_of).drop("return_cancelled_rate")


def kpi_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return seller KPIs: activity, ratings, on-time delivery and revenue concentration."""
    return _view(spark, folder, "kpi_sellers")


def quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality checks that gate a load and return the failures and status of each."""
    return run_checks(
        spark, _silver_reader(spark, folder), expectations.GATE_CHECKS
    ).results


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver tables and return the failures and status of every data quality check."""
    warehouse = open_warehouse(spark, folder, DEFAULT_AS_OF)
    checks = expectations.AUDIT_CHECKS
    raise_on_failure(warehouse.build({f"silver_{check.model}" for check in checks}))
    return run_checks(
        spark, lambda model: warehouse.read(f"silver_{model}"), checks
    ).results


def table_expectations(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check the type, mean, cardinality and freshness of silver columns."""
    column_expectations = expectations.column_expectations(as_of)
    return check_expectations(_silver_reader(spark, folder), column_expectations)


def _materialize_table(
    spark: SparkSession, folder: str, name: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    return open_warehouse(spark, folder, as_of).store(name)


def _view(
    spark: SparkSession, folder: str, name: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    return open_warehouse(spark, folder, as_of).compute(name)


def _silver_reader(spark: SparkSession, folder: str) -> Reader:
    return lambda model: _view(spark, folder, f"silver_{model}")
