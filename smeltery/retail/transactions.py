"""Cleaning what belongs to an order: its lines, payments and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    isnotnull,
    isnull,
    struct,
    unix_micros,
)

from smeltery.functions.dates import parse_month_first, parse_timestamp
from smeltery.functions.labels import label_by_group
from smeltery.functions.numbers import cents
from smeltery.functions.text import lower_trimmed, null_if_placeholder
from smeltery.operators.dedupe import first_per_key, ascending_nulls_last
from smeltery.operators.joins import with_totals
from smeltery.operators.quantiles import compute_outlier_fences
from smeltery.operators.reshape import with_columns_evaluated_once

# Payment types and their other spellings.
PAYMENT_TYPES = {
    "credit_card": ("credit card", "card"),
    "boleto": ("bank_slip", "bank slip"),
    "voucher": ("gift_card",),
    "debit_card": ("debit card",),
    "not_defined": ("undefined", "unknown"),
}


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per order and item number; the latest shipping limit, or an unreadable one, wins."""
    lines = (
        raw.dropna(
            subset=["order_id", "product_id", "seller_id", "shipping_limit_date"]
        )
        .filter(col("order_item_id").rlike(r"\A0*[1-9]\d*\z"))
        .withColumn(
            "shipping_limit_date", parse_month_first(col("shipping_limit_date"))
        )
    )
    order = [
        desc_nulls_first("shipping_limit_date"),
        desc("price"),
        desc("freight_value"),
        *ascending_nulls_last("product_id", "seller_id"),
    ]
    return first_per_key(lines, ["order_id", "order_item_id"], order)


def clean_payments(raw: DataFrame) -> DataFrame:
    """One row per order and payment number, without invalid or outlying amounts."""
    spelling = lower_trimmed("payment_type")
    payments = first_per_key(
        raw.filter("order_id IS NOT NULL AND payment_sequential IS NOT NULL"),
        ["order_id", "payment_sequential"],
        [
            desc("payment_value"),
            *ascending_nulls_last("payment_type", "payment_installments"),
        ],
    ).withColumns(
        {
            "payment_type": label_by_group(spelling, PAYMENT_TYPES, spelling),
            "payment_value": col("payment_value").try_cast("decimal(10,2)"),
        }
    )
    amount = cents(col("payment_value"))
    return (
        with_totals(payments, compute_outlier_fences(payments, amount))
        .filter("payment_installments > 0 AND payment_value > 0")
        .filter(amount.between(col("low_fence"), col("high_fence")))
        .select(*payments.columns)
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """The latest valid version of each review, with placeholder comments blanked out.

    The comments are most of the table but only break the very last ties. They are picked by an
    aggregate of their own, so a report that does not use them neither reads nor shuffles them.
    """
    times = {"created": "review_creation_date", "answered": "review_answer_timestamp"}
    comments = ("review_comment_title", "review_comment_message")
    valid = raw.filter("review_id IS NOT NULL AND order_id IS NOT NULL").filter(
        col("review_score").between(1, 5)
    )
    version = struct(
        (-unix_micros("created")).alias("latest_created"),
        isnull("answered").alias("unanswered"),
        (-unix_micros("answered")).alias("latest_answered"),
        "order_id",
        "review_score",
        *times,
    )
    nulls_last = [part for name in comments for part in (isnull(name), col(name))]
    return (
        with_columns_evaluated_once(
            valid, {time: parse_timestamp(col(n)) for time, n in times.items()}
        )
        .filter(isnotnull("created"))
        .withColumns({name: null_if_placeholder(name) for name in comments})
        .groupBy("review_id")
        .agg(
            F.min(version).alias("kept"),
            F.min(struct(version, *nulls_last)).alias("worded"),
        )
        .select(
            "review_id",
            "kept.order_id",
            col("kept.review_score").cast("int").alias("review_score"),
            *(f"worded.{name}" for name in comments),
            *(col(f"kept.{time}").alias(name) for time, name in times.items()),
        )
    )
