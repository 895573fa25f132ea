"""Schemas and CSV ingestion for the marketplace's nine raw sources."""

from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from smeltery.plans.outcomes import Outcome, require_settings, run_steps
from smeltery.sources.catalog import create_database, quoted
from smeltery.sources.csv import find_sources, read_csv, normalize_source_name
from smeltery.sources.raw import Reader, Source, folder_reader, require_sources

# The tables are mostly hexadecimal IDs and keys, which Zstandard compresses by half and Snappy cannot.
COMPRESSION = "zstd"

SOURCES = {
    "orders": Source(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string",
        "shop_orders",
    ),
    "order_items": Source(
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double",
        "shop_order_items",
    ),
    "payments": Source(
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double",
        "shop_payments",
    ),
    "reviews": Source(
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, "
        "review_answer_timestamp string",
        "shop_reviews",
    ),
    "products": Source(
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
        "shop_products",
    ),
    "customers": Source(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string",
        "shop_directory",
        "customers.csv",
    ),
    "sellers": Source(
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
        "shop_directory",
        "sellers.csv",
    ),
    "geolocation": Source(
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string",
        "shop_directory",
        "geolocation.csv",
    ),
    "category_translation": Source(
        "product_category_name string, product_category_name_english string",
        "shop_directory",
        "category_translation.csv",
    ),
}


def from_folder(spark: SparkSession, folder: str) -> Reader:
    """Return a source reader for a folder of raw Parquet tables."""
    return folder_reader(spark, folder, SOURCES)


def from_database(
    spark: SparkSession, database: str, stems: Mapping[str, str] | None = None
) -> Reader:
    """Return a source reader for the bronze tables written by ``load_csv_folder``."""
    table_by_source = _get_bronze_table_names(stems)
    return lambda name: spark.table(
        quoted(database, table_by_source.get(name, name.upper()))
    )


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    database: str,
    stems: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
) -> list[Outcome]:
    """Append each CSV source in a folder, as is, to a table named after its uppercased file stem.

    ``stems`` maps source names to file stems where the two differ. Sources in ``single_line``
    have no embedded newlines, so their files can be split across tasks.
    Missing tables are created. A failed source writes no rows and does not stop the others.
    """
    require_settings(folder=folder, database=database)
    require_sources(SOURCES, single_line)
    source_by_table = {
        table: name for name, table in _get_bronze_table_names(stems).items()
    }
    paths_by_table = {
        name.upper(): paths for name, paths in find_sources(spark, folder).items()
    }
    if not paths_by_table:
        raise FileNotFoundError(f"no CSV sources in {folder}")
    create_database(spark, database)

    def load_table(table: str) -> None:
        name = source_by_table.get(table)
        schema = SOURCES[name].schema if name else None
        df = read_csv(
            spark, paths_by_table[table], schema, single_line=name in single_line
        )
        writer = df.write.option("compression", COMPRESSION)
        writer.saveAsTable(quoted(database, table), format="parquet", mode="append")

    return run_steps(spark, paths_by_table, load_table)


def require_all_sources(
    spark: SparkSession, folder: str, database: str, stems: Mapping[str, str]
) -> None:
    """Raise if any source, resolved through ``stems``, has neither input files nor a bronze table."""
    tables_with_files = {name.upper() for name in find_sources(spark, folder)}
    missing = [
        f"{name} ({table})"
        for name, table in _get_bronze_table_names(stems).items()
        if table not in tables_with_files
        and not spark.catalog.tableExists(quoted(database, table))
    ]
    if missing:
        raise ValueError(f"no bronze table would feed {', '.join(missing)}")


def _get_bronze_table_names(stems: Mapping[str, str] | None) -> dict[str, str]:
    """Map each source name to its bronze table name."""
    stems = stems or {}
    require_sources(SOURCES, stems)
    table_by_source = {
        name: normalize_source_name(stems.get(name, name)).upper() for name in SOURCES
    }
    if len(set(table_by_source.values())) < len(table_by_source):
        raise ValueError("one bronze table cannot feed two sources")
    return table_by_source
