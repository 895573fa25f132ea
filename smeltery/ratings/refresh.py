"""Incremental refresh of the month-partitioned ratings fact table, including late-arriving rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    zeroifnull,
)

from smeltery.functions.dates import day_start_epoch
from smeltery.operators.changes import apply_changes, diff_snapshots
from smeltery.plans.outcomes import Outcome
from smeltery.plans.warehouse import Warehouse
from smeltery.ratings import facts, measures
from smeltery.ratings.events import (
    RATING_KEY,
    clean_ratings,
    has_valid_key,
    highest,
    month_start,
)
from smeltery.ratings.warehouse import open_batch_log
from smeltery.sources.scratch import materialize


def apply_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw ratings into the fact table and return change counts per month.

    Each key in the batch is recomputed from all its raw ratings, because the fact table does not
    record that a key was deleted for an invalid rating. New or changed ratings are therefore
    appended to the batch log for later batches and builds. Only changed month partitions are
    rewritten, so the merge is idempotent: replaying a batch writes nothing.
    """
    key_columns = list(RATING_KEY)
    as_of = warehouse.run.as_of
    table = warehouse.table("fact_ratings")
    deduped_batch = materialize(
        highest(batch.filter(has_valid_key(as_of))).withColumn(
            "month_start", month_start()
        )
    )
    months = table.partitions_of(deduped_batch)
    prior_ratings = (
        warehouse.sources("ratings")
        .filter(_is_in_months(months))
        .join(deduped_batch, key_columns, "semi")
    )
    prior_max_ratings = highest(prior_ratings).withColumnRenamed("rating", "known")
    resolved_ratings = materialize(
        deduped_batch.join(prior_max_ratings, key_columns, "left").withColumn(
            "rating", greatest("rating", "known")
        )
    )
    changed_ratings = resolved_ratings.filter("rating IS DISTINCT FROM known")
    if not changed_ratings.isEmpty():
        open_batch_log(warehouse.spark, warehouse.target).append(changed_ratings)
    incoming = warehouse.stamped(
        "fact_ratings", facts.ratings(clean_ratings(resolved_ratings, as_of))
    )

    table.create_if_absent(incoming)
    existing = table.read_partitions(months).join(deduped_batch, key_columns, "semi")
    changes = materialize(
        diff_snapshots(
            existing, incoming, key_columns, warehouse.models["fact_ratings"].stamps
        )
    )
    apply_changes(table, changes, key_columns)

    action = col("action")
    month = coalesce("after.month_start", "before.month_start")
    return changes.groupBy(month.alias("rating_month")).agg(
        count_if(action == "insert").alias("inserted"),
        count_if(action == "update").alias("updated"),
        count_if(action == "delete").alias("deleted"),
    )


def refresh_silver(warehouse: Warehouse) -> None:
    """Merge the applied batches into the silver ratings table, if it exists.

    The table is unpartitioned, so any change rewrites it in full; one call can cover several
    batches. Unchanged rows keep their load timestamp, and nothing is written if no rows changed.
    """
    key_columns = list(RATING_KEY)
    table_name = "silver_ratings"
    table = warehouse.table(table_name)
    batch_log = open_batch_log(warehouse.spark, warehouse.target)
    if not (table.exists() and batch_log.exists()):
        return
    existing = table.read()
    logged_ratings = batch_log.read()
    incoming = warehouse.stamped(
        table_name, clean_ratings(logged_ratings, warehouse.run.as_of)
    )
    matched = existing.join(logged_ratings, key_columns, "semi")
    changes = materialize(
        diff_snapshots(
            matched, incoming, key_columns, warehouse.models[table_name].stamps
        ).filter("action != 'unchanged'")
    )
    if not changes.isEmpty():
        upserts = changes.filter("after IS NOT NULL").select("after.*")
        table.replace(upserts.unionByName(existing.join(changes, key_columns, "anti")))


def refresh_reports(warehouse: Warehouse) -> list[Outcome]:
    """Rebuild the totals, users and KPIs downstream of the fact table, refreshing the views too."""
    return warehouse.rebuild(warehouse.built_from("fact_ratings"))


def monthly_totals(fact_ratings: DataFrame) -> DataFrame:
    """Return the fact table's row count and rating sum per month."""
    tenths_sum = F.sum(measures.tenths()).cast("decimal(20,0)")
    return fact_ratings.groupBy(col("month_start").alias("rating_month")).agg(
        count("*").alias("rows"),
        (tenths_sum / 10).cast("decimal(20,1)").alias("rating_sum"),
    )


def refresh_and_reconcile(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Apply a batch and return a monthly reconciliation of stored row counts before and after."""
    totals_before = materialize(
        monthly_totals(warehouse.read("fact_ratings")).selectExpr(
            "rating_month", "rows AS rows_before"
        )
    )
    change_counts = apply_batch(warehouse, batch)
    totals_after = monthly_totals(warehouse.read("fact_ratings")).withColumnRenamed(
        "rows", "rows_after"
    )
    metric_columns = [
        "rows_before",
        "rows_after",
        "inserted",
        "updated",
        "deleted",
        "rating_sum",
    ]
    return (
        totals_before.join(totals_after, "rating_month", "full")
        .join(change_counts, "rating_month", "left")
        .select(
            "rating_month", *(zeroifnull(name).alias(name) for name in metric_columns)
        )
    )


def _is_in_months(months: list[str]) -> Column:
    """Match raw ratings in ``months``, using range predicates so the scan can skip row groups."""
    starts = {date.fromisoformat(month) for month in months}
    ends = {(start + timedelta(days=31)).replace(day=1) for start in starts}
    range_predicates = [
        f"timestamp_unix >= {day_start_epoch(start)} AND timestamp_unix < {day_start_epoch(end)}"
        for start, end in zip(sorted(starts - ends), sorted(ends - starts), strict=True)
    ]
    return expr(" OR ".join(range_predicates) or "false")
