"""Test CSV ingestion into bronze tables, Parquet export and catalog publishing."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltery.ratings import bronze as ratings_bronze
from smeltery.retail import bronze as retail_bronze
from smeltery.sources import catalog
from smeltery.sources.csv import read_csv, write_csv
from smeltery.sources.footers import write_table_ddl
from tests.support import (
    assert_same_rows,
    find_parquet_files,
    create_dataframe,
    collect_sorted_tuples,
)

# Synthetic strings designed to break naive CSV handling.
EDGE_CASE_TEXTS = [
    "  padded  ",
    'say "hi", twice',
    '"',
    '""',
    "line\nbreak",
    "windows\r\nbreak",
    "bare\rreturn",
    "back\\slash\\",
    "#not a comment",
    "null",
    "São 👍",
    " ",
    "\n",
    "x" * 20_000,
]
SELLERS_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def get_statuses(outcomes) -> dict[str, str]:
    return {outcome.name: outcome.status for outcome in outcomes}


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    schema = "text string, n bigint, x double, last string"
    path = str(tmp_path / "t.csv")
    rows = [(text, 2**62, 0.1 + 0.2, text) for text in EDGE_CASE_TEXTS] + [
        (None,) * 4
    ] * 2
    write_csv(create_dataframe(spark, schema, [*rows, ("", 1, -1e300, "")]), path)
    expected_df = create_dataframe(spark, schema, [*rows, (None, 1, -1e300, None)])
    assert collect_sorted_tuples(
        read_csv(spark, [path], schema)
    ) == collect_sorted_tuples(expected_df)


def test_columns_are_matched_by_header_regardless_of_order_and_line_endings(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_bytes(b"\xef\xbb\xbftag,tagId\r\nnoir,7\r\n")
    df = read_csv(
        spark,
        [str(tmp_path / "t.csv")],
        "tag_id bigint, tag string",
        {"tagId": "tag_id"},
    )
    assert collect_sorted_tuples(df) == [(7, "noir")]


def test_csv_without_multiline_records_is_split_across_tasks(
    spark, tmp_path, database, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    sellers = "".join(f's{number},1,"a, b",rj\n' for number in range(1000))
    (tmp_path / "our vendors.csv").write_text(SELLERS_HEADER + sellers)
    (tmp_path / "category_translation.csv").write_text(
        "product_category_name,product_category_name_english\n"
        + '"two\nlines",x\n' * 1000
    )
    stems = {"sellers": "our vendors"}
    retail_bronze.load_csv_folder(
        spark, str(tmp_path), database, stems, single_line=["sellers"]
    )
    read_bronze = retail_bronze.from_database(spark, database, stems)
    assert len(read_bronze("sellers").inputFiles()) > 3
    assert collect_sorted_tuples(read_bronze("sellers")) == sorted(
        (f"s{n}", 1, "a, b", "rj") for n in range(1000)
    )
    assert (
        collect_sorted_tuples(read_bronze("category_translation"))
        == [("two\nlines", "x")] * 1000
    )
    with pytest.raises(
        ValueError, match=r"no bronze table would feed orders \(ORDERS\)"
    ):
        retail_bronze.require_all_sources(spark, str(tmp_path), database, stems)


def test_retail_load_appends_and_continues_after_source_failure(
    spark, tmp_path, database
):
    (tmp_path / "sellers.csv").write_text(SELLERS_HEADER + "s1,123, Rio ,rj\n")
    (tmp_path / "undeclared.csv").write_text("a,b\n1,x\n")
    (tmp_path / "orders.csv").write_text("wrong,header\n1,2\n")
    (tmp_path / "notes.txt").write_text("not a source")
    for _ in range(2):
        outcomes = retail_bronze.load_csv_folder(spark, str(tmp_path), database)
        assert get_statuses(outcomes) == {
            "ORDERS": "failed",
            "SELLERS": "done",
            "UNDECLARED": "done",
        }
    read_bronze = retail_bronze.from_database(spark, database)
    assert (
        collect_sorted_tuples(read_bronze("sellers"))
        == [("s1", 123, " Rio ", "rj")] * 2
    )
    assert collect_sorted_tuples(read_bronze("undeclared")) == [(1, "x")] * 2

    (tmp_path / "sellers.csv").write_text(
        SELLERS_HEADER + "s2,1,a,b\ns3,not a number,a,b\n"
    )
    outcomes = retail_bronze.load_csv_folder(spark, str(tmp_path), database)
    assert get_statuses(outcomes)["SELLERS"] == "failed"
    assert read_bronze("sellers").count() == 2


@pytest.mark.parametrize("job", [retail_bronze.load_csv_folder, ratings_bronze.ingest])
def test_loads_reject_missing_settings_and_empty_folders(spark, tmp_path, job):
    with pytest.raises(ValueError, match="database"):
        job(spark, str(tmp_path), " ")
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path), "unused")


def test_ingest_finds_nested_sources_adds_lineage_and_overwrites(
    spark, tmp_path, database
):
    contents = {
        "a/deep/Genome-Tags.CSV": "tagId,tag\n1,noir\n",
        "b/genome tags.csv": "tagId,tag\n2,\n",
        "b/links.csv": "unexpected\n1\n",
        "b/links.csv.bak": "ignored",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    for _ in range(2):
        outcomes = ratings_bronze.ingest(spark, str(tmp_path), database)
        assert get_statuses(outcomes) == {
            "bronze_genome_tags": "done",
            "bronze_links": "failed",
        }
    assert collect_sorted_tuples(
        ratings_bronze.from_database(spark, database)("genome_tags")
    ) == [
        (1, "noir"),
        (2, None),
    ]
    tag_row = spark.table(f"{database}.bronze_genome_tags").filter("tag_id = 1").first()
    assert tag_row["_source_file"].endswith("a/deep/Genome-Tags.CSV")
    assert tag_row["_source_bucket"] == f"file:{tmp_path}"
    report_df = ratings_bronze.build_ingestion_report(
        spark, database, ["bronze_genome_tags"]
    )
    assert collect_sorted_tuples(report_df) == [("bronze_genome_tags", 2, 5, 1, 2)]


def test_export_skips_views_preserves_types_and_overwrites(spark, tmp_path, database):
    arrays_df = create_dataframe(
        spark,
        "id int, xs array<string>",
        [(1, ["a", None]), (1, ["a", None]), (None, None)],
    )
    catalog.create_database(spark, database)
    arrays_df.repartition(3).write.saveAsTable(f"{database}.small")
    spark.range(100).write.saveAsTable(f"{database}.large")
    spark.sql(f"CREATE VIEW {database}.sample AS SELECT * FROM {database}.small")
    for single_file_tables in ([], ["small"]):
        outcomes = catalog.export_layer(
            spark, database, str(tmp_path), single_file_tables
        )
        assert get_statuses(outcomes) == {
            "small": "done",
            "large": "done",
            "sample": "skipped",
        }
        assert_same_rows(spark.read.parquet(str(tmp_path / "small")), arrays_df)
    (part_file,) = find_parquet_files(tmp_path / "small")
    assert part_file.name.endswith(".snappy.parquet")
    assert len(find_parquet_files(tmp_path / "large")) > 1
    assert not (tmp_path / "sample").exists()


def test_export_refuses_to_overwrite_source_table(spark, tmp_path, database):
    catalog.create_database(spark, database, str(tmp_path / "my layer"))
    spark.range(3).write.saveAsTable(f"{database}.numbers")
    outcomes = catalog.export_layer(spark, database, str(tmp_path / "my layer"))
    assert get_statuses(outcomes) == {"numbers": "failed"}
    assert spark.table(f"{database}.numbers").count() == 3


def test_publish_drops_lineage_columns_and_preserves_source_files(
    spark, tmp_path, database
):
    events_df = create_dataframe(
        spark,
        "id int, _source_file string, year int",
        [(1, "f", 2024), (None, "f", 2023)],
    )
    events_df.write.partitionBy("year").parquet(str(tmp_path / "it's here"))
    folders = {
        "bronze_events": catalog.Folder(str(tmp_path / "it's here"), events_df.schema),
        "silver_absent": catalog.Folder(str(tmp_path / "absent"), events_df.schema),
    }
    files_before = find_parquet_files(tmp_path)
    for _ in range(2):
        outcomes = catalog.publish_tables(
            spark, folders, f"{database}_external", database
        )
        assert get_statuses(outcomes) == {
            "bronze_events": "done",
            "silver_absent": "failed",
        }
        assert collect_sorted_tuples(spark.table(f"{database}.events")) == [
            (None, 2023),
            (1, 2024),
        ]
    assert spark.catalog.getTable(f"{database}.events").tableType == "MANAGED"
    assert find_parquet_files(tmp_path) == files_before


def test_register_external_table_does_not_drop_managed_table(spark, tmp_path, database):
    catalog.create_database(spark, database)
    spark.range(3).write.saveAsTable(f"{database}.numbers")
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(
            spark, database, "numbers", catalog.Folder(str(tmp_path / "other"))
        )
    assert spark.table(f"{database}.numbers").count() == 3


@pytest.mark.parametrize("only_hadoop", [False, True])
def test_schemas_are_discovered_per_file(spark, tmp_path, only_hadoop):
    prefix = tmp_path / "export"
    for name in ("events/more", "notes"):
        (prefix / name).mkdir(parents=True)
    shards = {
        "a 1%": pa.table({"same": [1, 2], "changed": [1, 2], "missing": [["x"], None]}),
        "b": pa.table({"same": [2], "changed": ["x"]}),
        "no rows": pa.table({"same": pa.array([], pa.string())}),
    }
    for name, shard in shards.items():
        pq.write_table(shard, prefix / "events/more" / f"{name}.parquet")
    # Intentionally invalid files.
    (prefix / "events/more/broken.parquet").write_text("not Parquet")
    (prefix / "notes/readme.txt").write_text("not a table")
    if only_hadoop:
        mount_key = f"fs.viewfs.mounttable.{tmp_path.name.replace('_', '-')}.link./lake"
        spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        prefix = f"viewfs://{mount_key.split('.')[3]}/lake/export"

    report = write_table_ddl(spark, str(prefix), str(tmp_path / "out"))
    assert collect_sorted_tuples(report.columns.drop("position")) == [
        ("events", "changed", "bigint", 2, 3, False),
        ("events", "changed", "string", 1, 3, False),
        ("events", "missing", "array<string>", 2, 3, True),
        ("events", "same", "bigint", 3, 3, True),
    ]
    ((unreadable_path,),) = collect_sorted_tuples(report.unreadable, "path")
    assert unreadable_path.endswith("/broken.parquet")
    (table_summary,) = json.loads((tmp_path / "out/summary.json").read_text()).values()
    assert table_summary["columns"] == dict(
        same="bigint", changed="bigint", missing="array<string>"
    )
    assert (tmp_path / "out/events.sql").read_text().count("CREATE TABLE") == 2
