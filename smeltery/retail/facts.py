"""Fact tables for the marketplace star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from smeltery.functions.dates import date_key, hour_boundaries
from smeltery.functions.keys import surrogate_key
from smeltery.functions.labels import label_by_lower_bound
from smeltery.functions.numbers import money
from smeltery.operators.joins import lookup_join


def sales(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order, product and seller, regardless of order status.

    ``total_payment_value`` is the order-level payment total, repeated on each row of the order.
    """
    payment_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    item_totals = items.groupBy("order_id", "product_id", "seller_id").agg(
        money(F.sum(money(col("price")))).alias("total_price"),
        money(F.sum(money(col("freight_value")))).alias("total_freight"),
        count("*").alias("item_count"),
    )
    return lookup_join(
        item_totals,
        orders.join(payment_totals, "order_id", "left"),
        "order_id",
        "inner",
    ).select(
        surrogate_key("order_id", "product_id", "seller_id").alias("sales_key"),
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("seller_id").alias("seller_key"),
        surrogate_key("product_id").alias("product_key"),
        date_key("order_purchase_timestamp").alias("order_date_key"),
        "order_purchase_timestamp",
        "order_status",
        "total_price",
        "total_freight",
        money(zeroifnull("paid")).alias("total_payment_value"),
        money(expr("total_price - total_freight")).alias("contribution_margin"),
        "item_count",
        trunc("order_purchase_timestamp", "month").alias("order_month"),
    )


def payments(cleaned: DataFrame) -> DataFrame:
    """Return one row per payment, with the amount per installment."""
    installment_amount = try_divide(
        col("payment_value").cast("double"), "payment_installments"
    )
    return cleaned.select(
        surrogate_key("order_id", "payment_sequential").alias("payment_key"),
        "*",
        installment_amount.alias("installment_amount"),
    )


def reviews(cleaned: DataFrame) -> DataFrame:
    """Return one row per review, with its sentiment and response time in days."""
    sentiment = label_by_lower_bound(
        col("review_score"), {"Positive": 4, "Neutral": 3}, "Negative"
    )
    return cleaned.select(
        surrogate_key("review_id").alias("review_key"),
        "*",
        datediff("review_answer_timestamp", "review_creation_date").alias(
            "response_time_days"
        ),
        sentiment.alias("review_sentiment"),
    )


def logistics(orders: DataFrame) -> DataFrame:
    """Return one row per delivered order, with fulfillment stage durations and on-time status."""
    purchased_at = col("order_purchase_timestamp")
    approved_at = col("order_approved_at")
    shipped_at = col("order_delivered_carrier_date")
    delivered_at = col("order_delivered_customer_date")
    estimated_delivery = col("order_estimated_delivery_date")
    return orders.filter(col("order_status") == "DELIVERED").select(
        surrogate_key("order_id").alias("logistics_key"),
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        *(purchased_at, approved_at, shipped_at, delivered_at, estimated_delivery),
        hour_boundaries(purchased_at, approved_at).alias("approval_time_hours"),
        datediff(shipped_at, approved_at).alias("carrier_processing_days"),
        datediff(delivered_at, shipped_at).alias("delivery_days"),
        datediff(delivered_at, purchased_at).alias("total_delivery_days"),
        datediff(estimated_delivery, delivered_at).alias("delivery_vs_estimate_days"),
        when(delivered_at <= estimated_delivery, "On Time")
        .otherwise("Delayed")
        .alias("delivery_status"),
    )
