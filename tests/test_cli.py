"""End-to-end CLI tests that chain commands as a nightly run would."""

import pytest

from smeltery.captures.career_store import ProfileStore
from smeltery.cli import main
from smeltery.ratings.bronze import SOURCES as RATING_SOURCES
from smeltery.retail import bronze
from smeltery.signs import classifier, images
from smeltery.sources.csv import write_csv
from smeltery.streaming.frames import FrameSmoother
from smeltery.streaming.ratings import RatingUpserter
from tests import odd_rows
from tests.support import create_dataframe, collect_sorted_tuples, write_raw_tables


def smeltery(command: str) -> int:
    return main(command.split())


def test_retail_pipeline_from_csv_to_published_tables(
    spark, tmp_path, database, capsys
):
    for name, source in bronze.SOURCES.items():
        write_csv(
            create_dataframe(spark, source.schema, odd_rows.RETAIL[name]),
            f"{tmp_path}/csv/{name}.csv",
        )
    build_args = f"--source {database} --from-database --target {tmp_path}/house --as-of 2024-09-30"
    for command in (
        f"load-retail --source {tmp_path}/csv --database {database}",
        f"build --subject retail {build_args} --catalog-prefix {database}",
        f"export --database {database}_gold --target {tmp_path}/export",
        f"check-export --source {tmp_path}/export --target {tmp_path}/schemas",
        f"publish --source {tmp_path}/export --external-database {database}_files "
        f"--database {database}_public",
    ):
        assert smeltery(command) == 0, command
    assert spark.table(f"{database}_public.fact_sales").count() == 10

    warehouse_args = f"--source {tmp_path}/house --as-of 2024-09-30"
    statement = "SELECT 'orders: ' || total_orders FROM retail_kpi_sales"
    assert (
        main([*f"sql --subject retail {warehouse_args} --statement".split(), statement])
        == 0
    )
    assert "orders: 8" in capsys.readouterr().out

    # The edge-case rows include a negative price, which the data quality checks treat as an error.
    assert smeltery(f"check-retail {warehouse_args}") == 1
    assert "expression" in capsys.readouterr().out


def test_custom_named_files_are_published_as_persistent_views(
    spark, tmp_path, database
):
    def write_source_csv(day: int, name: str, rows: list) -> None:
        schema = bronze.SOURCES[name].schema
        write_csv(
            create_dataframe(spark, schema, rows), f"{tmp_path}/{day}/our-{name}.csv"
        )

    for name in bronze.SOURCES:
        write_source_csv(1, name, odd_rows.RETAIL[name])
    write_source_csv(
        2, "reviews", [("new", "new order", 5, None, None, "2024-09-01", None)]
    )
    stems = " ".join(f"{name}=our-{name}" for name in bronze.SOURCES)
    common_args = (
        f"--target {tmp_path}/house --as-of 2024-09-30 --catalog-prefix {database}"
    )

    def get_total_reviews() -> int:
        return (
            spark.newSession()
            .table(f"{database}_view.retail_kpi_reviews")
            .first()
            .total_reviews
        )

    assert (
        smeltery(f"publish-retail --source {tmp_path}/1 {common_args} --stems {stems}")
        == 0
    )
    assert (
        spark.sql(f"SHOW VIEWS IN {database}_view").filter("NOT isTemporary").count()
        == 13
    )
    assert (
        spark.newSession()
        .table(f"{database}_view.retail_kpi_sales")
        .first()
        .total_orders
        == 8
    )
    reviews_before = get_total_reviews()

    bronze_args = f"{database}_bronze --stems {stems}"
    assert smeltery(f"load-retail --source {tmp_path}/2 --database {bronze_args}") == 0
    rebuild_args = (
        f"--from-database --source {bronze_args} {common_args} --only fact_reviews"
    )
    assert smeltery(f"build --subject retail {rebuild_args}") == 0
    assert get_total_reviews() == reviews_before + 1


def test_merge_sales_inserts_into_empty_warehouse(spark, tmp_path, capsys):
    raw_dir = write_raw_tables(tmp_path / "raw", bronze.SOURCES, odd_rows.RETAIL)
    assert (
        smeltery(
            f"merge-sales --source {raw_dir} --target {tmp_path}/house --as-of 2024-09-30"
        )
        == 0
    )
    assert "|insert|   10|" in capsys.readouterr().out


def test_late_ratings_update_fact_table_and_streaming_sink(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path / "raw", RATING_SOURCES, {"ratings": [(1, 1, 3.0, 1_700_000_000)]}
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "late.csv").write_text(
        "userId,movieId,rating,timestamp\n1,1,4.5,1700000000\n"
    )
    warehouse_args = f"--source {raw_dir} --target {tmp_path}/house --as-of 2024-09-30"
    for command in (
        f"build --subject ratings {warehouse_args} --only fact_ratings",
        f"refresh-ratings {warehouse_args} --delivery {landing_dir}/late.csv",
        f"stream-ratings --job upsert --source {landing_dir} --target {tmp_path}/stream",
    ):
        assert smeltery(command) == 0, command
    fact_df = spark.read.parquet(f"{tmp_path}/house/gold/ratings_fact_ratings")
    merged_df = RatingUpserter(spark, f"{tmp_path}/stream").ratings()
    assert (
        collect_sorted_tuples(fact_df, "rating_value")
        == collect_sorted_tuples(merged_df, "rating")
        == [(4.5,)]
    )


def test_saved_classifier_predictions_match_in_batch_and_streaming(
    spark, small_data, tmp_path
):
    classifier.train(
        images.filter_training_images(images.read_images(spark, small_data)),
        f"{tmp_path}/model",
    )
    frames_df = images.filter_valid_images(
        images.read_images(spark, small_data), "camera"
    )
    frames_df.write.parquet(f"{tmp_path}/raw/sign_images.parquet")
    for command in ("score-signs", "stream-frames"):
        common_args = (
            f"--source {tmp_path}/raw --model {tmp_path}/model --target {tmp_path}/out"
        )
        assert smeltery(f"{command} {common_args}") == 0
    scored_df = spark.read.parquet(f"{tmp_path}/out/sign_scores").filter(
        "score_rank = 1"
    )
    streamed_df = FrameSmoother(spark, f"{tmp_path}/out", None).frames()
    assert scored_df.count() == frames_df.count()
    predictions = collect_sorted_tuples(scored_df, "image_id", "predicted_label")
    assert collect_sorted_tuples(streamed_df, "image_id", "raw_label") == predictions
    top_predictions_df = classifier.predict(frames_df, f"{tmp_path}/model")
    assert (
        collect_sorted_tuples(top_predictions_df, "image_id", "predicted_label")
        == predictions
    )


def test_upsert_profiles_saves_scraped_profiles(spark, small_data, tmp_path):
    assert smeltery(f"upsert-profiles --source {small_data} --target {tmp_path}") == 0
    assert not ProfileStore(spark, str(tmp_path)).profiles().isEmpty()


def test_failed_source_returns_nonzero_exit_code(spark, tmp_path, database, capsys):
    (tmp_path / "links.csv").write_text("unexpected\n1\n")
    assert smeltery(f"ingest-ratings --source {tmp_path} --database {database}") == 1
    assert "failed  bronze_links" in capsys.readouterr().out


def test_runs_query_by_name(spark, small_data, capsys):
    assert smeltery(f"run --query retail_kpi_reviews --source {small_data}") == 0
    assert "five_star_percentage" in capsys.readouterr().out
    with pytest.raises(ValueError, match="takes no as_of"):
        smeltery(
            f"run --query retail_kpi_reviews --source {small_data} --as-of 2024-01-01"
        )


def test_large_report_export_is_complete_and_idempotent(
    spark, small_data, tmp_path, capsys
):
    row_count = spark.read.parquet(f"{small_data}/movie_ratings.parquet").count()
    command = (
        f"run --query ratings_quality_status --source {small_data} --target {tmp_path}"
    )
    for _ in range(2):
        assert smeltery(f"{command} --file-format csv") == 0
    output_dir = tmp_path / "ratings_quality_status.csv"
    assert (
        row_count > 200
        and f"saved {row_count} rows to {output_dir}" in capsys.readouterr().out
    )
    assert (
        sum(len(file.read_text().splitlines()) - 1 for file in output_dir.glob("*.csv"))
        == row_count
    )


def test_missing_arguments_are_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        smeltery("build --subject retail")
    assert "--source, --target, --as-of" in capsys.readouterr().err
