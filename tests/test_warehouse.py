"""Tests for building a warehouse from a DAG of models."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from smeltery.plans.outcomes import raise_on_failure
from smeltery.plans.warehouse import GOLD, SILVER, VIEW, Model, Warehouse
from tests.support import collect_sorted_tuples


def create_toy_warehouse(spark, target_dir, broken: bool = False) -> Warehouse:
    def filter_even_ids(numbers_df: DataFrame) -> DataFrame:
        return numbers_df.filter("id % 0 = 0" if broken else "id % 2 = 0")

    models = [
        Model("total", lambda df: df.selectExpr("sum(id) AS id"), ["doubled"], VIEW),
        Model("doubled", lambda df: df.selectExpr("id * 2 AS id"), ["evens"], GOLD),
        Model("evens", filter_even_ids, ["numbers"], SILVER, stamps=["run_id"]),
        Model("odds", lambda df: df.filter("id % 2 = 1"), ["numbers"], SILVER),
    ]
    return Warehouse(
        spark,
        "toy",
        models,
        lambda _: spark.range(5),
        date(2024, 1, 1),
        str(target_dir),
    )


def test_failure_skips_only_downstream_models_and_rerun_succeeds(spark, tmp_path):
    outcomes = create_toy_warehouse(spark, tmp_path, broken=True).build()
    assert [outcome.status for outcome in outcomes] == [
        "skipped",
        "skipped",
        "failed",
        "done",
    ]
    with pytest.raises(RuntimeError, match="evens"):
        raise_on_failure(outcomes)

    warehouse = create_toy_warehouse(spark, tmp_path)
    assert not warehouse.table("evens").exists()
    for _ in range(2):
        raise_on_failure(warehouse.build())
        assert collect_sorted_tuples(warehouse.inventory("id", "ids")) == [
            ("gold", "toy_doubled", 3, 3),
            ("silver", "toy_evens", 3, 3),
            ("silver", "toy_odds", 2, 2),
        ]
    assert collect_sorted_tuples(spark.table("toy_total")) == [(12,)]


def test_partial_build_runs_only_selected_models_and_dependencies(spark, tmp_path):
    warehouse = create_toy_warehouse(spark, tmp_path)
    assert [outcome.name for outcome in warehouse.build(["doubled"])] == [
        "doubled",
        "evens",
    ]
    assert not warehouse.table("odds").exists()
    with pytest.raises(ValueError, match="no model 'tripled'"):
        warehouse.build(["tripled"])


def test_built_warehouse_is_queryable_via_sql_and_catalog(spark, tmp_path, database):
    warehouse = create_toy_warehouse(spark, tmp_path)
    raise_on_failure(warehouse.build())
    warehouse.register(database)
    assert collect_sorted_tuples(spark.table(f"{database}_gold.doubled")) == [
        (0,),
        (4,),
        (8,),
    ]

    new_session = spark.newSession()
    create_toy_warehouse(new_session, tmp_path).attach()
    assert collect_sorted_tuples(new_session.sql("SELECT * FROM toy_total")) == [(12,)]
    assert collect_sorted_tuples(
        new_session.sql("SELECT DISTINCT run_id FROM toy_evens")
    ) == [(warehouse.run.run_id,)]
