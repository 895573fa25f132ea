"""Order cleaning, with a rejection reason for every raw row that is dropped."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    trim,
    upper,
    when,
)

from smeltery.functions.dates import parse_timestamp
from smeltery.functions.labels import first_match
from smeltery.operators.dedupe import first_per_key, ascending_nulls_last
from smeltery.operators.joins import with_totals
from smeltery.operators.quantiles import compute_outlier_fences
from smeltery.operators.reshape import repeat_rows, with_columns_evaluated_once

_STRING_COLUMNS = ("order_id", "customer_id", "order_status")
# Maps each order lifecycle stage to its raw timestamp column.
_STAGE_TIMESTAMP_COLUMNS = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
    "promised": "order_estimated_delivery_date",
}
_COLUMNS = (*_STRING_COLUMNS, *_STAGE_TIMESTAMP_COLUMNS.values())

# Rejection rules for orders with parseable timestamps. The first matching rule is reported.
_INCONSISTENCIES = {
    "delivery_before_purchase": "delivered < purchased",
    "delivery_before_carrier": "delivered < shipped",
    "approval_before_purchase": "approved < purchased",
    "estimated_before_purchase": "promised < purchased",
    "delivery_time_outlier": "delivery_time_days NOT BETWEEN low_fence AND high_fence",
}


def clean(raw: DataFrame) -> DataFrame:
    """Return one complete row per order, dropping invalid timelines and delivery time outliers."""
    return (
        _judged(raw)
        .filter(isnull("reason"))
        .select(
            "order_id",
            "customer_id",
            upper(trim("order_status")).alias("order_status"),
            *(
                col(stage).alias(column)
                for stage, column in _STAGE_TIMESTAMP_COLUMNS.items()
            ),
        )
    )


def get_rejected_orders(raw: DataFrame) -> DataFrame:
    """Return the full raw rows dropped by ``clean``, with ``reason`` and ``delivery_time_days``."""
    incomplete_df = raw.filter(~_is_complete()).withColumn("reason", lit("incomplete"))
    # Count identical rows and subtract the retained one so a hot order_id cannot overload one task.
    duplicate_counts_df = (
        raw.filter(_is_complete())
        .withColumn("copies", lit(1))
        .unionByName(_get_latest_versions(raw).withColumn("copies", lit(-1)))
        .groupBy(*_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    duplicates_df = repeat_rows(duplicate_counts_df, "copies").selectExpr(
        *_COLUMNS, "'duplicate' AS reason"
    )
    return (
        _judged(raw)
        .filter(isnotnull("reason"))
        .select(*_COLUMNS, "reason", "delivery_time_days")
        .unionByName(incomplete_df.unionByName(duplicates_df), allowMissingColumns=True)
    )


def _is_complete() -> Column:
    has_no_blanks = least(*map(trim, _STRING_COLUMNS)) != ""
    return reduce(operator.and_, map(isnotnull, _COLUMNS)) & has_no_blanks


def _get_latest_versions(raw: DataFrame) -> DataFrame:
    purchase_column = _STAGE_TIMESTAMP_COLUMNS["purchased"]
    tiebreakers = [
        name for name in _COLUMNS if name not in ("order_id", purchase_column)
    ]
    order_by = [desc(purchase_column), *ascending_nulls_last(*tiebreakers)]
    return first_per_key(raw.filter(_is_complete()), ["order_id"], order_by)


def _judged(raw: DataFrame) -> DataFrame:
    """Return each order's latest version with parsed timestamps and a rejection reason, if any."""
    is_parseable = reduce(operator.and_, map(isnotnull, _STAGE_TIMESTAMP_COLUMNS))
    timestamps = {
        stage: parse_timestamp(col(column))
        for stage, column in _STAGE_TIMESTAMP_COLUMNS.items()
    }
    parsed_df = with_columns_evaluated_once(
        _get_latest_versions(raw), timestamps
    ).withColumn(
        "delivery_time_days", when(is_parseable, datediff("delivered", "purchased"))
    )
    fences_df = compute_outlier_fences(
        parsed_df, col("delivery_time_days"), few_values=True
    )
    rejection_rules = {
        "unreadable_time": ~is_parseable,
        **{reason: expr(condition) for reason, condition in _INCONSISTENCIES.items()},
    }
    return with_totals(parsed_df, fences_df).withColumn(
        "reason", first_match(rejection_rules)
    )
