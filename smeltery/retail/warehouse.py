"""Marketplace warehouse definition: models, their dependencies and their storage layouts."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.changes import apply_changes, diff_snapshots
from smeltery.plans.outcomes import FAILED, Outcome, require_settings
from smeltery.plans.views import SqlView
from smeltery.plans.warehouse import GOLD, SILVER, VIEW, Model, Warehouse
from smeltery.retail import (
    bronze,
    dimensions,
    directory,
    facts,
    kpis,
    orders,
    products,
    transactions,
    views,
)
from smeltery.sources.raw import Reader
from smeltery.sources.scratch import materialize
from smeltery.sources.tables import TableLayout

_layout = partial(TableLayout, compression=bronze.COMPRESSION)
_silver_model = partial(
    Model, layer=SILVER, layout=_layout(), stamps=["loaded_at"], costly=True
)
_gold = partial(Model, layer=GOLD, layout=_layout(), stamps=["created_at"])


def _view(name: str, view: SqlView, rereads: bool = False) -> Model:
    return Model(name, view, view.inputs, VIEW, costly=True, rereads=rereads)


MODELS = (
    _silver_model("silver_customers", directory.clean_customers, ["customers"]),
    _silver_model("silver_geolocation", directory.clean_geolocation, ["geolocation"]),
    _silver_model("silver_sellers", directory.clean_sellers, ["sellers"]),
    _silver_model(
        "silver_products", products.clean, ["products", "category_translation"]
    ),
    _silver_model("silver_orders", orders.clean, ["orders"]),
    _silver_model(
        "silver_order_items", transactions.clean_order_items, ["order_items"]
    ),
    _silver_model("silver_payments", transactions.clean_payments, ["payments"]),
    _silver_model("silver_reviews", transactions.clean_reviews, ["reviews"]),
    _gold(
        "dim_customer",
        dimensions.customer,
        ["silver_customers", "silver_orders", "as_of"],
    ),
    _gold("dim_date", dimensions.calendar, ["spark"]),
    _gold("dim_product", dimensions.product, ["silver_products"]),
    _gold("dim_seller", dimensions.seller, ["silver_sellers"]),
    _gold("dim_geolocation", dimensions.geolocation, ["silver_geolocation"]),
    _gold(
        "fact_sales",
        facts.sales,
        ["silver_orders", "silver_order_items", "silver_payments"],
        layout=_layout("order_month"),
    ),
    _gold("fact_payments", facts.payments, ["silver_payments"]),
    _gold("fact_reviews", facts.reviews, ["silver_reviews"]),
    _gold("fact_logistics", facts.logistics, ["silver_orders"]),
    _view("delivery_performance", views.DELIVERY_PERFORMANCE),
    _view("review_score_analysis", views.REVIEW_SCORE_ANALYSIS),
    _view("sales_orders_wide", views.SALES_ORDERS_WIDE),
    _view("product_performance", views.PRODUCT_PERFORMANCE),
    _view("seller_performance", views.SELLER_PERFORMANCE),
    _view("category_performance", views.CATEGORY_PERFORMANCE),
    _view("customer_360", views.CUSTOMER_360),
    _view("kpi_customers", kpis.CUSTOMERS, rereads=True),
    _view("kpi_logistics", kpis.LOGISTICS),
    _view("kpi_products", kpis.PRODUCTS, rereads=True),
    _view("kpi_reviews", kpis.REVIEWS),
    _view("kpi_sales", kpis.SALES),
    _view("kpi_sellers", kpis.SELLERS),
)


def open_warehouse(
    spark: SparkSession,
    source: str | Reader | None,
    as_of: date,
    target: str | None = None,
) -> Warehouse:
    """Open the warehouse over a folder of raw tables or a reader such as ``bronze.from_database``.

    ``source`` may be ``None`` when only reading an already built warehouse.
    """
    reader = source if callable(source) else bronze.from_folder(spark, source)
    return Warehouse(spark, "retail", MODELS, reader, as_of, target)


def publish_folder(
    spark: SparkSession,
    folder: str,
    stems: Mapping[str, str],
    target: str,
    as_of: date,
    catalog_prefix: str,
    single_line: Collection[str] = (),
) -> list[Outcome]:
    """Load a CSV folder into bronze, build silver and gold, and register the views in the catalog.

    ``stems`` maps each source to its file stem, which also determines its bronze table. A missing
    source raises an error before anything is loaded. The build is skipped if any load fails.
    """
    require_settings(folder=folder, target=target, catalog_prefix=catalog_prefix)
    database = f"{catalog_prefix}_bronze"
    bronze.require_all_sources(spark, folder, database, stems)
    load_results = bronze.load_csv_folder(spark, folder, database, stems, single_line)
    if any(result.status == FAILED for result in load_results):
        return load_results
    warehouse = open_warehouse(
        spark, bronze.from_database(spark, database, stems), as_of, target
    )
    build_results = warehouse.build()
    warehouse.register(catalog_prefix)
    return load_results + build_results


def merge_sales(warehouse: Warehouse) -> DataFrame:
    """Merge recomputed sales into ``fact_sales`` on ``sales_key`` and return the per-key changes.

    New orders and payments shift the outlier fences and can affect any sale, so the full snapshots
    are compared. Only changed month partitions are rewritten; unchanged rows keep ``created_at``.
    """
    table = warehouse.table("fact_sales")
    snapshot_df = warehouse.stamped("fact_sales", warehouse.compute("fact_sales"))
    table.create_if_absent(snapshot_df)
    changes_df = materialize(
        diff_snapshots(table.read(), snapshot_df, ["sales_key"], ignore=["created_at"])
    )
    apply_changes(table, changes_df, ["sales_key"])
    return changes_df
