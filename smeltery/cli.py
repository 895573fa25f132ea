"""Command-line interface with one subcommand per job. Exits with 1 unless the job fully succeeds."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.captures.career_store import ProfileStore
from smeltery.captures.pages import read_captures
from smeltery.functions.dates import today
from smeltery.operators.quality import check_expectations, run_checks
from smeltery.plans.outcomes import FAILED, Outcome
from smeltery.plans.warehouse import Warehouse
from smeltery.ratings import bronze as ratings_bronze
from smeltery.ratings import warehouse as ratings_warehouse
from smeltery.ratings.refresh import apply_batch, refresh_reports, refresh_silver
from smeltery.reports import FORMATS, REPORTS, run_report, save_report
from smeltery.retail import bronze as retail_bronze
from smeltery.retail import expectations
from smeltery.retail import warehouse as retail_warehouse
from smeltery.session import build_session
from smeltery.signs import images
from smeltery.signs.hands import detect_hands
from smeltery.signs.models import load_model
from smeltery.signs.photographs import decode_files, score_photographs
from smeltery.sources import catalog, files
from smeltery.sources.csv import read_csv
from smeltery.sources.footers import write_table_ddl
from smeltery.sources.scratch import short_lived
from smeltery.sources.tables import materialize_table
from smeltery.streaming.arrivals import ArrivalCleaner, read_ratings_stream
from smeltery.streaming.frames import FrameSmoother, read_frames_stream
from smeltery.streaming.ratings import DailyActivity, RatingUpserter

_MAX_DISPLAY_ROWS = 200

_SUBJECTS = {
    "retail": (retail_bronze, retail_warehouse),
    "ratings": (ratings_bronze, ratings_warehouse),
}
_RATING_STREAMS = {
    "clean": ArrivalCleaner,
    "upsert": RatingUpserter,
    "daily": DailyActivity,
}

# Shared option definitions. Each command selects its options through its parameter names.
_OPTIONS = {
    "subject": {"choices": _SUBJECTS},
    "query": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "job": {"choices": _RATING_STREAMS},
    "source": {"help": "input folder"},
    "from_database": {
        "action": "store_true",
        "help": "the source is a bronze database",
    },
    "target": {"help": "output folder"},
    "database": {"help": "database in the Spark catalog"},
    "external_database": {"help": "database for the tables over the folders"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day that counts as today, as yyyy-mm-dd",
    },
    "only": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "build these models and their inputs",
    },
    "catalog_prefix": {
        "help": "also list the tables in the databases <prefix>_<layer>"
    },
    "statement": {"help": "Spark SQL over names such as retail_kpi_sales"},
    "audit": {
        "action": "store_true",
        "help": "run every declared test, not only the gate",
    },
    "delivery": {"help": "CSV file or folder of newly delivered ratings"},
    "single_file": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "tables to merge into one file each",
    },
    "stems": {
        "nargs": "+",
        "metavar": "SOURCE=STEM",
        "help": "the file that feeds each source",
    },
    "single_line": {
        "nargs": "+",
        "metavar": "SOURCE",
        "help": "sources with one line per row",
    },
    "file_format": {"choices": FORMATS},
    "fact_only": {
        "action": "store_true",
        "help": "leave totals and KPIs to a later refresh",
    },
    "every": {"help": "keep watching at this interval, such as '1 minute'"},
    "model": {"help": "folder of a saved classifier or table of templates"},
}


def load_retail(
    spark: SparkSession,
    source: str,
    database: str,
    stems: Sequence[str] = (),
    single_line: Sequence[str] = (),
) -> bool:
    """Append a folder of marketplace CSV sources to bronze tables."""
    outcomes = retail_bronze.load_csv_folder(
        spark, source, database, _parse_assignments(stems), single_line
    )
    return _report_outcomes(outcomes)


def ingest_ratings(
    spark: SparkSession, source: str, database: str, single_line: Sequence[str] = ()
) -> bool:
    """Overwrite bronze tables with the rating CSV sources found under a prefix."""
    return _report_outcomes(ratings_bronze.ingest(spark, source, database, single_line))


def publish_retail(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date,
    catalog_prefix: str,
    stems: Sequence[str] = (),
    single_line: Sequence[str] = (),
) -> bool:
    """Load a folder of marketplace CSV sources, build the warehouse and publish its views."""
    outcomes = retail_warehouse.publish_folder(
        spark,
        source,
        _parse_assignments(stems),
        target,
        as_of,
        catalog_prefix,
        single_line,
    )
    return _report_outcomes(outcomes)


def build(
    spark: SparkSession,
    subject: str,
    source: str,
    target: str,
    as_of: date,
    from_database: bool = False,
    only: list[str] | None = None,
    catalog_prefix: str | None = None,
    stems: Sequence[str] = (),
) -> bool:
    """Build a warehouse from raw Parquet tables or a bronze database."""
    warehouse = _open(spark, subject, source, from_database, target, as_of, stems)
    outcomes = warehouse.build(only)
    if catalog_prefix:
        warehouse.register(catalog_prefix)
    return _report_outcomes(outcomes)


def sql(
    spark: SparkSession, subject: str, source: str, as_of: date, statement: str
) -> bool:
    """Run a SQL statement against the tables and views of an existing warehouse."""
    _, warehouse_module = _SUBJECTS[subject]
    warehouse_module.open_warehouse(spark, None, as_of, source).attach()
    return _show(spark.sql(statement))


def check_retail(
    spark: SparkSession, source: str, as_of: date, audit: bool = False
) -> bool:
    """Run data quality checks on the silver tables of an existing marketplace warehouse."""
    warehouse = retail_warehouse.open_warehouse(spark, None, as_of, source)

    def read_silver(model: str) -> DataFrame:
        return warehouse.table(f"silver_{model}").read()

    checks = expectations.AUDIT_CHECKS if audit else expectations.GATE_CHECKS
    check_report = run_checks(spark, read_silver, checks)
    _show(check_report.results)
    all_expectations = (
        *expectations.column_expectations(as_of),
        *expectations.freshness_expectations(today()),
    )
    _show(check_expectations(read_silver, all_expectations))
    return not check_report.failed


def merge_sales(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date,
    from_database: bool = False,
    stems: Sequence[str] = (),
) -> bool:
    """Merge changes into the sales fact table of an existing marketplace warehouse."""
    warehouse = _open(spark, "retail", source, from_database, target, as_of, stems)
    return _show(retail_warehouse.merge_sales(warehouse).groupBy("action").count())


def refresh_ratings(
    spark: SparkSession,
    source: str,
    delivery: str,
    target: str,
    as_of: date,
    from_database: bool = False,
    fact_only: bool = False,
) -> bool:
    """Apply a batch to the existing rating fact table, then refresh silver ratings and reports."""
    schema = ratings_bronze.SOURCES["ratings"].schema
    batch_df = read_csv(spark, [delivery], schema, ratings_bronze.HEADER_ALIASES)
    warehouse = _open(spark, "ratings", source, from_database, target, as_of)
    _show(apply_batch(warehouse, batch_df).orderBy("rating_month"))
    if fact_only:
        return True
    refresh_silver(warehouse)
    return _report_outcomes(refresh_reports(warehouse))


def export(
    spark: SparkSession, database: str, target: str, single_file: Sequence[str] = ()
) -> bool:
    """Write each table of a database to its own Parquet folder."""
    return _report_outcomes(catalog.export_layer(spark, database, target, single_file))


def check_export(spark: SparkSession, source: str, target: str) -> bool:
    """Write DDL for exported folders and report unreadable files and inconsistent column types."""
    report = write_table_ddl(spark, source, target)
    issue_dfs = (report.columns.filter("NOT is_consistent"), report.unreadable)
    return all(map(_show, issue_dfs)) and all(df.isEmpty() for df in issue_dfs)


def publish(
    spark: SparkSession, source: str, external_database: str, database: str
) -> bool:
    """Register exported folders and copy them to managed tables without lineage columns."""
    folders = {
        name: catalog.Folder(path)
        for name, path in _list_subfolders(spark, source).items()
    }
    return _report_outcomes(
        catalog.publish_tables(spark, folders, external_database, database)
    )


def stream_ratings(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    as_of: date | None = None,
    every: str | None = None,
) -> bool:
    """Clean, upsert or aggregate the rating CSV files that have landed since the last run."""
    stream = read_ratings_stream(spark, source)
    _RATING_STREAMS[job](spark, target, as_of).start(stream, every).awaitTermination()
    return True


def upsert_profiles(spark: SparkSession, source: str, target: str) -> bool:
    """Upsert a scraping run's career records into the profile store."""
    ProfileStore(spark, target).upsert(read_captures(spark, source))
    return True


def score_signs(spark: SparkSession, source: str, model: str, target: str) -> bool:
    """Write the top five sign predictions for each test image and camera frame."""
    images_df = images.filter_valid_images(
        images.read_images(spark, source), "test", "camera"
    )
    materialize_table(load_model(spark, model).rank(images_df), target, "sign_scores")
    return True


def score_photos(spark: SparkSession, source: str, model: str, target: str) -> bool:
    """Write the top sign prediction for each photo in a folder and list unreadable files."""
    scores_df = score_photographs(spark, source, load_model(spark, model))
    return _show(
        materialize_table(scores_df, target, "photo_scores").filter("pixels IS NULL")[
            ["path", "status"]
        ]
    )


def cut_hands(spark: SparkSession, source: str, target: str) -> bool:
    """Write the hand's bounding box and cropped image for each colour frame in a folder."""
    hands_df = materialize_table(
        detect_hands(decode_files(spark, source)), target, "hands"
    )
    return _show(hands_df.groupBy("hand_found").count())


def stream_frames(
    spark: SparkSession, source: str, model: str, target: str, every: str | None = None
) -> bool:
    """Score and smooth the camera frames that have landed since the last run."""
    smoother = FrameSmoother(spark, target, load_model(spark, model))
    smoother.start(read_frames_stream(spark, source), every).awaitTermination()
    return True


def run(
    spark: SparkSession,
    query: str,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    file_format: str = "parquet",
) -> bool:
    """Run a report on a folder of raw tables and save it, or preview it if no target is given."""
    if not target:
        return all(map(_show, run_report(spark, query, source, as_of=as_of).values()))
    for output in save_report(spark, query, source, file_format, target, as_of):
        print(f"saved {output.rows.count()} rows to {output.path}")
    return True


_COMMANDS = (
    load_retail,
    ingest_ratings,
    publish_retail,
    build,
    sql,
    check_retail,
    merge_sales,
    refresh_ratings,
    export,
    check_export,
    publish,
    stream_ratings,
    upsert_profiles,
    score_signs,
    score_photos,
    cut_hands,
    stream_frames,
    run,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        _register_command(
            subparsers.add_parser(
                _to_kebab_case(command.__name__), help=command.__doc__
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    spark = build_session()
    with short_lived(spark):
        succeeded = options.pop("command")(spark, **options)
    return 0 if succeeded else 1


def _register_command(
    parser: argparse.ArgumentParser, command: Callable[..., bool]
) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        option_kwargs = (
            {"required": True} if required else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            **option_kwargs,
            **_OPTIONS[parameter.name],
        )
    parser.set_defaults(command=command)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _open(
    spark: SparkSession,
    subject: str,
    source: str,
    from_database: bool,
    target: str,
    as_of: date,
    stems: Sequence[str] = (),
) -> Warehouse:
    bronze_module, warehouse_module = _SUBJECTS[subject]
    if stems and not (from_database and bronze_module is retail_bronze):
        raise ValueError("stems apply only to a bronze database of the marketplace")
    source_kwargs = {"stems": _parse_assignments(stems)} if stems else {}
    sources = (
        bronze_module.from_database(spark, source, **source_kwargs)
        if from_database
        else source
    )
    return warehouse_module.open_warehouse(spark, sources, as_of, target)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }


def _list_subfolders(spark: SparkSession, folder: str) -> dict[str, str]:
    return {
        entry.name: entry.path
        for entry in files.list_folder(spark, folder)
        if entry.is_folder
    }


def _report_outcomes(outcomes: list[Outcome]) -> bool:
    for outcome in outcomes:
        print(f"{outcome.status:8}{outcome.name}  {outcome.detail}".rstrip())
    return all(outcome.status != FAILED for outcome in outcomes)


def _show(rows: DataFrame) -> bool:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)
    return True
