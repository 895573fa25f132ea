"""Test the ratings warehouse against reference SQL implementing the same rules."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from smeltery.operators import sizing
from smeltery.plans.outcomes import raise_on_failure
from smeltery.plans.warehouse import DEFAULT_AS_OF, KPI, SILVER, Warehouse
from smeltery.ratings import (
    activity,
    bronze,
    calendar,
    events,
    facts,
    genres,
    movies,
    queries,
)
from smeltery.ratings.refresh import (
    apply_batch,
    refresh_and_reconcile,
    refresh_reports,
    refresh_silver,
)
from smeltery.ratings.warehouse import MODELS, open_warehouse
from smeltery.sources.tables import Table
from smeltery.statements import build_sql_statement
from tests import odd_rows
from tests.odd_rows import to_epoch_seconds
from tests.support import (
    assert_model_matches,
    assert_same_rows,
    find_parquet_files,
    get_executed_plan,
    create_dataframe,
    collect_dicts,
    count_input_rows,
    run_sql,
    side_by_side,
    collect_sorted_tuples,
    write_raw_tables,
)

# The reference SQL reproduces these tables except for their hashed surrogate keys.
KEYED_MODELS = {
    "dim_genres": "genre_attributes",
    "dim_tags": "tag_attributes",
    "fact_genome_scores": "genome_score_attributes",
    "fact_ratings": "rating_attributes",
    "fact_user_tags": "tag_event_attributes",
}
SURROGATE_KEYS = (
    "genre_key",
    "tag_key",
    "genome_score_key",
    "rating_key",
    "tag_event_key",
)
MODELS_WITH_REFERENCE_SQL = [
    *(model.name for model in MODELS if model.name.startswith(("silver_", "kpi_"))),
    *KEYED_MODELS,
    *"dim_movies dim_users genre_analysis movie_360 user_360 median_ratings".split(),
    *"tag_intelligence tag_rating_link".split(),
]
REFERENCE_QUERIES = [*MODELS_WITH_REFERENCE_SQL, "dim_date", "quality_status"]


def get_expected_rows(raw_dir: str, name: str) -> list[dict]:
    return run_sql(
        raw_dir, build_sql_statement("ratings", KEYED_MODELS.get(name, name))
    )


def build(spark, base_dir: Path, rows_by_source: dict) -> tuple[str, Warehouse]:
    """Build the full warehouse, verify the row counts of its 22 tables and open it for reading."""
    raw_dir = write_raw_tables(base_dir, bronze.SOURCES, rows_by_source)
    inventory = queries.warehouse_build(spark, raw_dir, str(base_dir / "warehouse"))
    assert_same_rows(inventory, get_expected_rows(raw_dir, "warehouse_inventory"))
    return raw_dir, open_warehouse(
        spark, None, DEFAULT_AS_OF, str(base_dir / "warehouse")
    )


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return build(spark, tmp_path_factory.mktemp("odd"), odd_rows.RATINGS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return build(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def results(spark, small_data):
    def query_without_surrogate_keys(name: str):
        return getattr(queries, name)(spark, small_data).drop(*SURROGATE_KEYS)

    with side_by_side(REFERENCE_QUERIES, query_without_surrogate_keys) as futures:
        yield futures


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_sql(results, small_data, name):
    assert_same_rows(results[name].result(), get_expected_rows(small_data, name))


@pytest.mark.parametrize("name", MODELS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["odd", "empty"])
def test_built_model_matches_reference_sql(request, data, name):
    raw_dir, warehouse = request.getfixturevalue(data)
    assert_model_matches(warehouse.read(name), get_expected_rows(raw_dir, name))


def test_edge_case_ratings_get_expected_quality_status(spark, odd):
    raw_dir, _ = odd
    assert_same_rows(
        queries.quality_status(spark, raw_dir),
        get_expected_rows(raw_dir, "quality_status"),
    )


def test_build_registers_views(spark, odd):
    for view in ("genre_analysis", "movie_360", "tag_intelligence", "user_360"):
        assert spark.catalog.tableExists(f"ratings_{view}")


def test_tables_have_audit_columns(odd):
    _, warehouse = odd
    silver_dfs = [
        warehouse.table(model.name).read() for model in MODELS if model.layer == SILVER
    ]
    (audit_values,) = {
        row
        for df in silver_dfs
        for row in collect_sorted_tuples(df, "run_id", "loaded_at")
    }
    assert None not in audit_values
    for name in ("dim_movies", "dim_users"):
        validity = collect_sorted_tuples(
            warehouse.table(name).read(), "is_current", "expiration_date"
        )
        assert set(validity) == {(True, datetime(9999, 12, 31))}


@pytest.mark.parametrize(
    ("name", "partition"),
    [
        ("fact_ratings", "month_start=2024-08-01"),
        ("fact_user_tags", "tagged_date=2024-07-02"),
        ("kpi_time_series", "month_start=2024-08-01"),
        ("kpi_movie_performance", "release_period=1990"),
        ("kpi_movie_performance", "release_period=other"),
    ],
)
def test_tables_are_partitioned(odd, name, partition):
    _, warehouse = odd
    assert find_parquet_files(Path(warehouse.table(name).path) / partition)


def test_tag_keys_are_consistent_across_tables(odd):
    _, warehouse = odd
    keys = dict(
        collect_sorted_tuples(warehouse.read("dim_tags"), "tag_name", "tag_key")
    )
    assert len(set(keys.values())) == len(keys)
    for fact in ("fact_user_tags", "fact_genome_scores"):
        for tag, key in collect_sorted_tuples(warehouse.read(fact), "tag", "tag_key"):
            assert keys.get(tag) == key
    tag_events = warehouse.read("fact_user_tags")
    assert tag_events.filter("isnull(tag_event_key) != isnull(tagged_at)").isEmpty()


@pytest.mark.parametrize(
    ("name", "condition", "expected"),
    [
        (
            "dim_movies",
            "movie_id = 2",
            {
                "release_decade_label": "2010s",
                "movie_age_category": "Recent",
                "genre_category": "Dual Genre",
            },
        ),
        (
            "dim_genres",
            "genre_name = 'Horror'",
            {"target_audience": "Thrill Seekers", "typical_content_rating": "R"},
        ),
        (
            "dim_date",
            "date_key = 20231231",
            {
                "is_year_end": True,
                "is_month_start": False,
                "quarter_start_date": date(2023, 10, 1),
            },
        ),
        (
            "kpi_user_engagement",
            "user_id = 1",
            {
                "tenure_category": "5-10 Years",
                "user_cohort_group": "2015-2019 Cohort",
                "unique_movies_rated": 9,
                "engagement_percentile": "Bottom 50%",
            },
        ),
        (
            "kpi_movie_performance",
            "movie_id = 2",
            {
                "rating_median": Decimal("3.0"),
                "unique_raters": 4,
                "rating_tier": "3.5+ Star",
            },
        ),
        (
            "kpi_genre_combinations",
            "genre_combination = 'Drama + Drama'",
            {
                "total_ratings": 180,
                "rating_median": Decimal("2.5"),
                "market_position": "Emerging",
            },
        ),
        (
            "kpi_tag_analytics",
            "tag_name = 'noir'",
            {
                "tag_source": "Both",
                "ratings_for_tagged_movies": 67,
                "avg_tags_per_movie": 1.5,
            },
        ),
        (
            "kpi_time_series",
            "rating_date = '2024-09-30'",
            {
                "monthly_total_ratings": 1,
                "mom_rating_change_pct": -50.0,
                "season": "Fall",
            },
        ),
        (
            "kpi_executive_summary",
            "true",
            {
                "light_users": 62,
                "regular_users": 0,
                "ratings_30d": 2,
                "latest_daily_avg_rating": 5,
            },
        ),
    ],
)
def test_additional_columns_have_expected_values(odd, name, condition, expected):
    _, warehouse = odd
    assert collect_dicts(warehouse.read(name).filter(condition).select(*expected)) == [
        expected
    ]


def test_date_dimension_handles_leap_day_as_of_date(spark):
    labels = dict(
        collect_sorted_tuples(
            calendar.dimension(spark, date(2024, 2, 29)), "date_key", "period_label"
        )
    )
    assert max(labels) == 20290228
    days = (20240229, 20240228, 20240226, 20240225, 20240218, 20240131, 20231231)
    assert [labels[day] for day in days] == [
        "Today",
        "Yesterday",
        "This Week",
        "Last Week",
        "This Month",
        "Last Month",
        "Historical",
    ]


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, medium_data
):
    profile = collect_dicts(queries.bronze_profile(spark, medium_data))
    assert len(profile) == 21
    for row in profile:
        counts_sql = "SELECT count(*) AS n, count({column_name}) AS filled, "
        counts_sql += "count(DISTINCT {column_name}) AS different FROM {table_name}"
        (exact,) = run_sql(medium_data, counts_sql.format(**row))
        assert (row["row_count"], row["null_count"]) == (
            exact["n"],
            exact["n"] - exact["filled"],
        )
        assert row["approx_distinct"] == pytest.approx(exact["different"], rel=0.03)
    previews = queries.bronze_previews(spark, medium_data)
    assert [df.count() for df in previews.values()] == [10] * 4


def test_incremental_batch_rewrites_only_changed_month_partitions(spark, tmp_path):
    jan, feb, mar, apr, may, jun = (
        to_epoch_seconds(2024, month, 1) for month in range(1, 7)
    )
    history = [(1, 1, 3.0, jan), (1, 1, 3.0, feb), (1, 1, 3.0, mar), (2, 1, 3.0, mar)]
    history += [(1, 1, 10.0, apr), (1, 1, 3.0, jun - 1)]
    batch = [(1, 1, 10.0, feb), (1, 1, 4.5, mar), (2, 1, 1.0, mar), (1, 1, 4.0, apr)]
    batch += [
        (1, 1, 3.0, jun - 1),
        (1, 1, 2.0, jun),
        (1, 1, 2.0, jun),
        (1, 1, 2.0, 2**62),
    ]
    schema = bronze.SOURCES["ratings"].schema
    history_df = create_dataframe(spark, schema, history)
    batch_df = create_dataframe(spark, schema, batch)
    warehouse = open_warehouse(
        spark, lambda _: history_df, DEFAULT_AS_OF, str(tmp_path)
    )
    warehouse.store("fact_ratings")
    files_before = find_parquet_files(tmp_path)

    assert collect_sorted_tuples(refresh_and_reconcile(warehouse, batch_df)) == [
        (date(2024, 1, 1), 1, 1, 0, 0, 0, Decimal("3.0")),
        (date(2024, 2, 1), 1, 0, 0, 0, 1, Decimal("0.0")),
        (date(2024, 3, 1), 2, 2, 0, 1, 0, Decimal("7.5")),
        (date(2024, 5, 1), 1, 1, 0, 0, 0, Decimal("3.0")),
        (date(2024, 6, 1), 0, 1, 1, 0, 0, Decimal("2.0")),
    ]
    files_after = find_parquet_files(tmp_path)
    assert {file.parent.name[-10:] for file in files_before & files_after} == {
        "2024-01-01",
        "2024-05-01",
    }
    full_warehouse = open_warehouse(
        spark, lambda _: history_df.union(batch_df), DEFAULT_AS_OF
    )
    assert_same_rows(
        warehouse.read("fact_ratings"), full_warehouse.compute("fact_ratings")
    )

    for replay_df in (batch_df, batch_df.limit(0)):
        refresh_and_reconcile(warehouse, replay_df)
        assert find_parquet_files(tmp_path) == files_after


def test_consecutive_batches_match_full_build(spark, tmp_path):
    timestamp = to_epoch_seconds(2024, 9, 1)
    schema = bronze.SOURCES["ratings"].schema
    initial_rows = {
        "ratings": [(1, 1, 2.0, timestamp)],
        "movies": [(1, "Up (2009)", "Comedy")],
    }
    batches = [
        [(1, 1, 5.0, timestamp), (2, 1, 9.0, timestamp)],
        [(1, 1, 3.0, timestamp), (2, 1, 4.0, timestamp)],
        [(3, 1, 1.0, timestamp)],
    ]
    raw_dir = write_raw_tables(tmp_path / "raw", bronze.SOURCES, initial_rows)
    warehouse = open_warehouse(spark, raw_dir, DEFAULT_AS_OF, str(tmp_path / "house"))
    raise_on_failure(warehouse.build(["movie_360", "dim_users"]))
    for batch in batches:
        apply_batch(warehouse, create_dataframe(spark, schema, batch))
    refresh_silver(warehouse)
    raise_on_failure(refresh_reports(warehouse))

    assert collect_sorted_tuples(
        warehouse.read("fact_ratings"), "user_id", "rating_value"
    ) == [(1, 5), (3, 1)]
    all_rows = initial_rows | {"ratings": sum(batches, initial_rows["ratings"])}
    full_raw_dir = write_raw_tables(tmp_path / "all", bronze.SOURCES, all_rows)
    full_warehouse = open_warehouse(spark, full_raw_dir, DEFAULT_AS_OF)
    for name in ("silver_ratings", "fact_ratings", "movie_360", "dim_users"):
        assert_same_rows(warehouse.read(name), full_warehouse.compute(name))
    assert_same_rows(
        warehouse.compute("silver_ratings"), full_warehouse.compute("silver_ratings")
    )


def test_silver_refresh_updates_run_id_only_for_changed_rows(spark, tmp_path):
    timestamp = to_epoch_seconds(2024, 9, 1)
    schema = bronze.SOURCES["ratings"].schema
    history_df = create_dataframe(
        spark, schema, [(user, 1, 3.0, timestamp) for user in (1, 2, 3)]
    )
    initial, incremental, rerun = (
        open_warehouse(spark, lambda _: history_df, DEFAULT_AS_OF, str(tmp_path))
        for _ in range(3)
    )
    raise_on_failure(initial.build(["fact_ratings"]))
    batch = [
        (user, 1, rating, timestamp)
        for user, rating in enumerate((1.0, 4.0, 9.0, 2.0), 1)
    ]
    apply_batch(incremental, create_dataframe(spark, schema, batch))
    refresh_silver(incremental)
    assert collect_sorted_tuples(
        incremental.table("silver_ratings").read(), "user_id", "rating", "run_id"
    ) == [
        (1, 3, initial.run.run_id),
        (2, 4, incremental.run.run_id),
        (4, 2, incremental.run.run_id),
    ]
    files_before = set(tmp_path.rglob("part-*"))
    refresh_silver(rerun)
    assert set(tmp_path.rglob("part-*")) == files_before


def test_kpi_queries_write_same_tables_as_full_build(spark, odd, monkeypatch):
    (raw_dir, warehouse), written_tables, original_replace = odd, {}, Table.replace

    def record_replace(table: Table, df) -> None:
        written_tables[table.path.rpartition("/ratings_")[2]] = table
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", record_replace)
    names = [model.name for model in MODELS if model.layer == KPI]
    with side_by_side(
        names, lambda name: getattr(queries, name)(spark, raw_dir)
    ) as futures:
        for name in names:
            futures[name].result()
            assert (
                written_tables[name].read().schema
                == warehouse.table(name).read().schema
            )
            assert_same_rows(
                written_tables[name].read().drop("created_at"), warehouse.read(name)
            )


@pytest.mark.parametrize("name", ["kpi_genre_combinations", "kpi_executive_summary"])
def test_kpi_reads_each_raw_rating_once(spark, odd, name):
    read_raw = bronze.from_folder(spark, odd[0])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_source(source: str):
        df = read_raw(source)
        return df.mapInArrow(count_rows, df.schema) if source == "ratings" else df

    open_warehouse(spark, read_source, DEFAULT_AS_OF).store(name)
    assert rows_read.value == len(odd_rows.RATINGS["ratings"])


def test_tiers_and_quadrants_change_exactly_at_thresholds(spark, odd):
    _, warehouse = odd

    def with_rating_counts(name: str, *counts: int):
        template_df = warehouse.read(name).limit(1).withColumn("avg_rating", lit(3.7))
        return template_df.withColumn("total_ratings", explode(lit(list(counts))))

    tiers = movies.performance(
        with_rating_counts("kpi_movie_performance", 4_999, 5_000, 9_999, 10_000)
    )
    assert collect_sorted_tuples(tiers, "total_ratings", "popularity_tier") == [
        (4_999, "Very Popular (1K+)"),
        (5_000, "Major Hit (5K+)"),
        (9_999, "Major Hit (5K+)"),
        (10_000, "Blockbuster (10K+)"),
    ]
    quadrants = genres.performance(
        with_rating_counts("kpi_genre_performance", 499_999, 500_000)
    )
    assert collect_sorted_tuples(quadrants, "total_ratings", "strategic_position") == [
        (499_999, "Question Marks (High Quality, Low Volume)"),
        (500_000, "Stars (High Quality, High Volume)"),
    ]


def test_ratings_are_deduplicated_and_aggregated_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    ratings = [
        (1, 1, 2.0, 10),
        (1, 1, 5.0, 10),
        (1, 2, 1.0, 20),
        (1, 3, 3.0, 30),
        (2, 1, 4.0, 40),
    ]
    write_raw_tables(
        tmp_path, bronze.SOURCES, {"ratings": [*ratings, (2, 2, 3.5, 86_400)]}
    )
    file_size = (tmp_path / "movie_ratings.parquet").stat().st_size
    monkeypatch.setattr(sizing, "TASK_BYTES", file_size // 20)

    cleaned_df = events.clean_ratings(
        bronze.from_folder(spark, tmp_path)("ratings"), DEFAULT_AS_OF
    )
    daily_df = activity.daily(facts.ratings(cleaned_df))
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(daily_df)) == [
        "20",
        "20",
    ]
    assert collect_sorted_tuples(daily_df) == [
        (date(1970, 1, 1), 4, 2, 3, 2, 1, 3.25),
        (date(1970, 1, 2), 1, 1, 1, 0, 0, 3.5),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_reports_share_fact_table_scans(spark, tmp_path):
    ratings = [(1 + n % 2, 1 + n % 3, 3.0, n) for n in range(1, 10_001)]
    movie_rows = [(movie_id, "Title (2001)", "Drama|War") for movie_id in (1, 2, 3)]
    raw_dir = write_raw_tables(
        tmp_path, bronze.SOURCES, {"ratings": ratings, "movies": movie_rows}
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", raw_dir)
    outcomes = open_warehouse(spark, raw_dir, DEFAULT_AS_OF).build()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    raise_on_failure(outcomes)
    rows_read = (
        count_input_rows(spark, raw_dir)
        - calendar.dimension(spark, DEFAULT_AS_OF).count()
    )
    # Building the fact table takes three scans. Daily activity, movie totals, user behaviour,
    # rating history and genre audiences then take one scan each.
    assert rows_read // len(ratings) == 3 + 5


def test_summary_pushes_down_90_day_filter_to_ratings_scan(odd, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_executed_plan(odd[1].read("platform_summary"))
    scans = re.findall("FileScan .*/ratings_fact_ratings.*", plan)
    assert scans and all(
        "GreaterThanOrEqual(rating_date,2024-07-02)" in scan for scan in scans
    )


def test_distinct_counts_handle_duplicates_null_ids_and_no_recent_ratings(
    spark, tmp_path
):
    ratings = [(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 1, 4.0, 86_400), (1, 2, 5.0, 20)]
    ratings += [
        (2, 1, 1.0, 30),
        (3, 9, 2.0, 40),
        (None, 1, 3.0, 50),
        (4, None, 3.0, 60),
    ]
    movie_rows = [
        (1, "One (2001)", "Drama|War"),
        (2, None, None),
        (None, "Three", "Drama"),
    ]
    _, warehouse = build(
        spark, tmp_path, {"ratings": ratings, "movies": movie_rows * 2}
    )

    def read_rows(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(warehouse.read(name), *columns)

    counts = read_rows(
        "dim_users", "user_id", "lifetime_rating_count", "lifetime_movies_count"
    )
    assert counts == [(1, 3, 2), (2, 1, 1), (3, 1, 1)]
    assert read_rows("movie_360", "movie_id", "unique_raters") == [(1, 2), (2, 1)]
    assert read_rows("genre_analysis", "genre_name", "unique_users") == [
        ("Drama", 2),
        ("Unknown", 1),
    ]
    assert read_rows("kpi_genre_combinations") == []
    summary = read_rows(
        "kpi_executive_summary", "total_users", "ratings_90d", "latest_daily_ratings"
    )
    assert summary == [(3, 0, None)]
