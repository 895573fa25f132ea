"""Test the retail warehouse against reference SQL implementing the same rules."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, explode, lit, spark_partition_id

from smeltery.plans.outcomes import raise_on_failure
from smeltery.plans.warehouse import DEFAULT_AS_OF, VIEW
from smeltery.retail import (
    bronze,
    directory,
    expectations,
    facts,
    orders,
    queries,
    views,
)
from smeltery.retail.warehouse import MODELS, merge_sales, open_warehouse
from smeltery.sources.scratch import materialize
from smeltery.statements import build_sql_statement
from tests import odd_rows
from tests.support import (
    assert_model_matches,
    assert_same_rows,
    find_parquet_files,
    get_executed_plan,
    create_dataframe,
    run_sql,
    side_by_side,
    collect_sorted_tuples,
    write_raw_tables,
)

MODELS_WITH_REFERENCE_SQL = [
    model.name
    for model in MODELS
    if model.name not in ("dim_date", "dim_product", "dim_seller", "dim_geolocation")
]
OTHER_QUERIES = [
    "dim_date",
    "keyed_dimensions",
    "order_rejects",
    "quality_tests",
    "table_expectations",
]


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("odd"), bronze.SOURCES, odd_rows.RETAIL
    )


@pytest.fixture(scope="module", params=["odd", "empty"])
def built(spark, tmp_path_factory, request):
    rows_by_source = odd_rows.RETAIL if request.param == "odd" else {}
    raw_dir = write_raw_tables(
        tmp_path_factory.mktemp(request.param), bronze.SOURCES, rows_by_source
    )
    warehouse = open_warehouse(spark, raw_dir, DEFAULT_AS_OF)
    raise_on_failure(warehouse.build())
    return raw_dir, warehouse


@pytest.fixture(scope="module")
def results(spark, small_data):
    names = MODELS_WITH_REFERENCE_SQL + OTHER_QUERIES
    with side_by_side(
        names, lambda name: getattr(queries, name)(spark, small_data)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", MODELS_WITH_REFERENCE_SQL + OTHER_QUERIES)
def test_query_matches_reference_sql(results, small_data, name):
    assert_same_rows(
        results[name].result(), run_sql(small_data, build_sql_statement("retail", name))
    )


@pytest.mark.parametrize("name", MODELS_WITH_REFERENCE_SQL)
def test_built_model_matches_reference_sql(built, name):
    raw_dir, warehouse = built
    assert_model_matches(
        warehouse.read(name), run_sql(raw_dir, build_sql_statement("retail", name))
    )


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_report_matches_reference_sql(spark, built, name):
    raw_dir, _ = built
    assert_same_rows(
        getattr(queries, name)(spark, raw_dir),
        run_sql(raw_dir, build_sql_statement("retail", name)),
    )


def test_full_build_stores_17_tables_and_registers_13_views(
    spark, small_data, tmp_path
):
    inventory = queries.warehouse_build(spark, small_data, str(tmp_path))
    assert_same_rows(
        inventory,
        run_sql(small_data, build_sql_statement("retail", "warehouse_inventory")),
    )
    view_names = [f"retail_{model.name}" for model in MODELS if model.layer == VIEW]
    assert len(view_names) == 13 and all(map(spark.catalog.tableExists, view_names))
    orders_df = spark.read.parquet(str(tmp_path / "silver" / "retail_silver_orders"))
    assert orders_df.filter("loaded_at IS NULL").isEmpty()


def test_valid_and_rejected_order_counts_sum_to_raw_count(spark, odd_data):
    raw_df = bronze.from_folder(spark, odd_data)("orders")
    rejected_df = orders.get_rejected_orders(raw_df)
    assert rejected_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()
    assert rejected_df.count() + orders.clean(raw_df).count() == raw_df.count()
    assert rejected_df.select("reason").distinct().count() == 8


def test_skewed_geolocation_medians_match_reference_sql(spark, small_data):
    raw_df = bronze.from_folder(spark, small_data)("geolocation")
    expected = run_sql(small_data, build_sql_statement("retail", "silver_geolocation"))
    assert_same_rows(directory.clean_geolocation(raw_df, one_task_points=3), expected)


def test_customer_status_and_sales_growth_depend_on_as_of_date(spark, odd_data):
    warehouse = open_warehouse(spark, odd_data, date(2024, 10, 1))
    statuses = collect_sorted_tuples(
        warehouse.compute("dim_customer"), "customer_id", "customer_status"
    )
    assert statuses == [("c1", "Active"), ("c2", "Inactive"), ("c3", "Inactive")]
    sales = warehouse.compute("kpi_sales").first()
    assert (sales.current_month_orders, sales.sales_growth_mom_percentage) == (0, None)
    assert sales.return_cancelled_rate == 12.5


def test_day_counts_use_utc_regardless_of_session_time_zone(spark, odd_data, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    expected = run_sql(odd_data, build_sql_statement("retail", "fact_logistics"))
    assert_same_rows(queries.fact_logistics(spark, odd_data), expected)


def test_combined_source_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        open_warehouse(spark, small_data, DEFAULT_AS_OF).compute("silver_customers")
    )
    assert "EqualTo(source_file,customers.csv)" in plan
    assert "seller_id" not in plan


def test_review_kpis_prune_unused_comment_columns(spark, small_data):
    assert "review_comment" not in get_executed_plan(
        queries.kpi_reviews(spark, small_data)
    )


@pytest.mark.usefixtures("as_if_large")
def test_sales_join_splits_skewed_order_across_tasks(spark):
    orders_df = spark.range(5000).selectExpr(
        "string(id) AS order_id",
        "'c' AS customer_id",
        "'DELIVERED' AS order_status",
        "timestamp'2024-01-01' AS order_purchase_timestamp",
    )
    items_df = spark.range(60_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS order_id",
        "md5(string(id)) AS product_id",
        "'s' AS seller_id",
        "1D AS price",
        "1D AS freight_value",
    )
    sales_df = facts.sales(
        orders_df, items_df, orders_df.selectExpr("order_id", "1.00 AS payment_value")
    )
    assert "skew=true" in get_executed_plan(sales_df)


def test_merge_sales_matches_full_build_and_is_idempotent(spark, odd_data, tmp_path):
    initial_orders = [
        row
        for row in odd_rows.RETAIL["orders"]
        if row[0] != "o6" and "pending" not in row
    ]
    initial_payments = [row for row in odd_rows.RETAIL["payments"] if row[1] == 1]
    initial_items = [
        *odd_rows.RETAIL["order_items"],
        ("shadowed", "1", "p1", "s1", "tbd", 1.0, 1.0),
    ]
    initial_rows = {
        "orders": initial_orders,
        "payments": initial_payments,
        "order_items": initial_items,
    }
    warehouse_dir = str(tmp_path / "warehouse")
    initial_raw_dir = write_raw_tables(
        tmp_path / "earlier", bronze.SOURCES, initial_rows
    )
    open_warehouse(spark, initial_raw_dir, DEFAULT_AS_OF, warehouse_dir).store(
        "fact_sales"
    )

    warehouse = open_warehouse(spark, odd_data, DEFAULT_AS_OF, warehouse_dir)
    actions = {
        action for (action,) in collect_sorted_tuples(merge_sales(warehouse), "action")
    }
    assert actions == {"insert", "update", "delete", "unchanged"}
    expected = run_sql(odd_data, build_sql_statement("retail", "fact_sales"))
    assert_same_rows(warehouse.read("fact_sales").drop("order_month"), expected)

    files_before = find_parquet_files(warehouse_dir)
    rerun_df = merge_sales(
        open_warehouse(spark, odd_data, DEFAULT_AS_OF, warehouse_dir)
    )
    assert rerun_df.filter("action != 'unchanged'").isEmpty()
    assert find_parquet_files(warehouse_dir) == files_before


def test_audit_evaluates_every_declared_check(spark, small_data):
    results = queries.quality_audit(spark, small_data)
    evaluated_checks = set(
        collect_sorted_tuples(results, "model", "column_name", "check_name")
    )
    assert len(evaluated_checks) == len(expectations.AUDIT_CHECKS)
    assert results.filter("failures IS NULL").isEmpty()


def test_review_fan_out_for_skewed_order_spans_multiple_partitions(spark, built):
    _, warehouse = built
    tables = {name: warehouse.read(name) for name in views.SALES_ORDERS_WIDE.inputs}
    tables["fact_sales"] = (
        tables["fact_sales"].limit(1).withColumn("order_id", lit("hot"))
    )
    tables["fact_reviews"] = spark.range(350_000).selectExpr(
        "'hot' order_id", "5 review_score"
    )
    wide_df = views.SALES_ORDERS_WIDE(*map(materialize, tables.values()))
    partition_counts_df = wide_df.groupBy(spark_partition_id()).count()
    counts = [count for _, count in collect_sorted_tuples(partition_counts_df)]
    assert sum(counts) == 350_000 * tables["fact_sales"].count()
    assert all(count < 350_000 for count in counts)


def test_wide_sales_preserve_null_keys_and_duplicates_at_chunk_boundary(spark, built):
    _, warehouse = built
    tables = {name: warehouse.read(name) for name in views.SALES_ORDERS_WIDE.inputs}
    sale_df = tables["fact_sales"].limit(1)
    chunk_size = views.COPIES_PER_TASK
    order_ids = explode(array(*map(lit, [None, "unreviewed", "full", "over", "over"])))
    null_key = lit(None).cast("string")
    tables["fact_sales"] = sale_df.withColumn("order_id", order_ids).withColumn(
        "customer_key", null_key
    )
    reviewed_orders_df = create_dataframe(
        spark, "order_id string, n int", [(None, 2), ("full", 0), ("over", 1)]
    )
    tables["fact_reviews"] = reviewed_orders_df.selectExpr(
        "order_id", "5 AS review_score", f"explode(sequence(1, {chunk_size} + n))"
    )
    wide_df = views.SALES_ORDERS_WIDE(*map(materialize, tables.values()))
    expected_counts = {
        None: 1,
        "full": chunk_size,
        "over": 2 * (chunk_size + 1),
        "unreviewed": 1,
    }
    expected = [
        (order_id, None, count) for order_id, count in expected_counts.items()
    ] * sale_df.count()
    assert (
        collect_sorted_tuples(wide_df.groupBy("order_id", "customer_id").count())
        == expected
    )


@pytest.fixture(scope="module")
def stored_empty(spark, tmp_path_factory):
    raw_dir = write_raw_tables(tmp_path_factory.mktemp("raw"), bronze.SOURCES, {})
    warehouse = open_warehouse(spark, raw_dir, DEFAULT_AS_OF)
    raise_on_failure(warehouse.build(model.name for model in MODELS if model.is_stored))
    return warehouse


@pytest.mark.parametrize(
    ("view", "score"),
    [
        ("product_performance", "avg_review_score"),
        ("seller_performance", "avg_seller_review_score"),
        ("customer_360", "avg_review_score"),
    ],
)
def test_reviews_are_joined_only_when_score_is_selected(
    stored_empty, configure, view, score
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = stored_empty.read(view)
    assert "review_score" in get_executed_plan(df)
    assert "review_score" not in get_executed_plan(df.drop(score))


@pytest.mark.usefixtures("as_if_large")
def test_wide_sales_scan_each_table_once_and_prune_unused_dimensions(
    spark, tmp_path, configure
):
    duplicated_rows = {name: rows * 2 for name, rows in odd_rows.RETAIL.items()}
    raw_dir = write_raw_tables(tmp_path, bronze.SOURCES, duplicated_rows)
    warehouse = open_warehouse(spark, raw_dir, DEFAULT_AS_OF)
    raise_on_failure(warehouse.build(["sales_orders_wide"]))
    # Disable AQE: its final plan would omit branches that ran but returned no rows.
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    wide_df = warehouse.read("sales_orders_wide")
    projected_df = wide_df.select("order_id", "payment_value")

    def get_scanned_tables(df) -> list[str]:
        return sorted(
            re.findall(r"FileScan .*/gold/retail_(\w+)", get_executed_plan(df))
        )

    assert get_scanned_tables(wide_df) == sorted(views.SALES_ORDERS_WIDE.inputs)
    assert get_scanned_tables(projected_df) == [
        "fact_logistics",
        "fact_reviews",
        "fact_sales",
    ]
    expected = run_sql(raw_dir, build_sql_statement("retail", "sales_orders_wide"))
    assert_model_matches(wide_df, expected)
    assert_same_rows(
        projected_df,
        [{name: row[name] for name in projected_df.columns} for row in expected],
    )


def test_hex_id_tables_compress_to_under_60_percent_of_raw_size(spark, tmp_path):
    table = open_warehouse(spark, None, DEFAULT_AS_OF, str(tmp_path)).table(
        "silver_orders"
    )
    table.replace(
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS order_id")
    )
    (file,) = find_parquet_files(table.path)
    assert pq.read_metadata(file).num_rows == 20_000
    assert file.stat().st_size < 0.6 * 32 * 20_000
