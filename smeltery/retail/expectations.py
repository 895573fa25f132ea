"""Data quality checks for the marketplace's silver tables."""

from datetime import date

from smeltery.operators.quality import (
    NOT_CONSTANT,
    NOT_EMPTY,
    NOT_NULL,
    UNIQUE,
    WARN,
    Check,
    Expectation,
    accepted_values,
    between,
    satisfies,
    has_length,
    matches,
    mean_between,
    not_matches,
    has_type,
    is_fresh,
    unique_together,
)
from smeltery.retail.directory import LATITUDES, LONGITUDES, MIN_ZIP, STATES, ZIP_DIGITS
from smeltery.retail.transactions import PAYMENT_TYPES

# Core checks that form the quality gate for every load.
GATE_CHECKS = (
    Check("customers", "customer_id", UNIQUE),
    Check("customers", "customer_city", NOT_NULL),
    Check("customers", "customer_city", NOT_EMPTY),
    Check("customers", "customer_state", matches("[A-Z]{2}")),
    Check("orders", "order_id", UNIQUE),
    Check("reviews", "review_score", between(1, 5)),
    Check("order_items", "order_item_id", unique_together("order_id")),
    Check("order_items", "shipping_limit_date", NOT_NULL),
    Check("order_items", "price", NOT_NULL),
    Check("order_items", "price", satisfies("price >= 0")),
    Check("order_items", "price", between(0, 10_000), WARN, allowed=100),
    Check("order_items", "freight_value", between(0, 500), WARN),
    Check("payments", "payment_type", accepted_values(*PAYMENT_TYPES, "unknown"), WARN),
    Check("geolocation", "geolocation_state", has_length(2)),
    Check("geolocation", "geolocation_city", has_length(2, 100), WARN),
    Check("sellers", "seller_id", has_length(32), WARN),
    Check("sellers", "seller_city", matches("[a-z0-9 -]+"), WARN, allowed=50),
    Check("sellers", "seller_city", not_matches(r"\s\s"), WARN),
)

# Additional columns that must not be null, and string columns that must not be blank.
_NOT_NULL_COLUMNS = {
    "customers": "customer_id customer_unique_id customer_zip_code_prefix customer_state",
    "geolocation": "geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city "
    "geolocation_state duplicate_count",
    "order_items": "order_id order_item_id product_id seller_id freight_value",
    "orders": "order_id customer_id order_purchase_timestamp order_estimated_delivery_date",
    "payments": "order_id payment_sequential payment_installments payment_value",
    "products": "product_id product_category_name product_name_length product_description_length "
    "product_photos_qty product_weight_g product_length_cm product_height_cm product_width_cm "
    "is_uncategorized has_outlier_dimensions",
    "reviews": "review_id order_id review_score review_creation_date",
    "sellers": "seller_id seller_zip_code_prefix seller_city seller_state",
}
_NOT_EMPTY_COLUMNS = {
    "customers": "customer_id customer_unique_id customer_state",
    "geolocation": "geolocation_city geolocation_state",
    "sellers": "seller_id seller_city seller_state",
}
_TRIMMED = not_matches(r"\A\s|\s\z", "trimmed")
_PLAUSIBLE_DATE = between(date(2016, 1, 1), date(2030, 12, 31))
_VALID_ZIP = matches(rf"\d{{{ZIP_DIGITS}}}")

# Full check suite for periodic audits, including the gate checks.
AUDIT_CHECKS = (
    *GATE_CHECKS,
    *(
        Check(model, column, rule)
        for rule, columns_by_model in (
            (NOT_NULL, _NOT_NULL_COLUMNS),
            (NOT_EMPTY, _NOT_EMPTY_COLUMNS),
        )
        for model, columns in columns_by_model.items()
        for column in columns.split()
    ),
    Check("customers", "customer_zip_code_prefix", matches(r"\d+"), WARN),
    Check("customers", "customer_city", matches(r"\p{Ll}++(?: \p{Ll}++)*+"), WARN),
    Check("customers", "customer_city", _TRIMMED, WARN),
    Check("customers", "customer_state", has_length(2), WARN),
    Check("geolocation", "geolocation_zip_code_prefix", UNIQUE),
    Check("geolocation", "geolocation_zip_code_prefix", _VALID_ZIP),
    Check(
        "geolocation",
        "geolocation_lat",
        unique_together("geolocation_lng"),
        WARN,
        error_above=100,
    ),
    Check("geolocation", "geolocation_lat", between(*LATITUDES)),
    Check("geolocation", "geolocation_lng", between(*LONGITUDES)),
    Check(
        "geolocation",
        "geolocation_lat",
        between(-33.75, 5.27, "on_land"),
        WARN,
        error_above=50,
    ),
    Check(
        "geolocation",
        "geolocation_lng",
        between(-73.99, -34.79, "on_land"),
        WARN,
        error_above=50,
    ),
    Check(
        "geolocation", "geolocation_city", not_matches("[A-Z]"), WARN, error_above=100
    ),
    Check("geolocation", "geolocation_city_original", NOT_NULL, WARN),
    Check("geolocation", "geolocation_city_original", NOT_EMPTY, WARN),
    Check("geolocation", "geolocation_state", accepted_values(*STATES)),
    Check("geolocation", "duplicate_count", between(1, 10_000), WARN),
    Check("geolocation", "duplicate_count", between(1, 100, "usual"), WARN, allowed=10),
    Check("order_items", "order_id", has_length(10, 50)),
    Check("order_items", "shipping_limit_date", _PLAUSIBLE_DATE, WARN),
    Check("payments", "payment_sequential", unique_together("order_id")),
    Check("products", "product_id", UNIQUE),
    Check("reviews", "review_id", UNIQUE),
    Check("sellers", "seller_id", UNIQUE),
    Check("sellers", "seller_id", _TRIMMED, WARN),
    Check("sellers", "seller_zip_code_prefix", UNIQUE, WARN),
    Check("sellers", "seller_zip_code_prefix", _VALID_ZIP),
    Check(
        "sellers", "seller_zip_code_prefix", between(MIN_ZIP, "99999"), WARN, allowed=10
    ),
    Check("sellers", "seller_city", _TRIMMED),
    Check("sellers", "seller_city", has_length(2, 50), WARN),
    Check(
        "sellers", "seller_city", has_length(3, 100, "usual_length"), WARN, allowed=100
    ),
    Check("sellers", "seller_state", accepted_values(*STATES)),
)


def column_expectations(as_of: date) -> tuple[Expectation, ...]:
    """Return column-level expectations for the as-of date."""
    return (
        Expectation("order_items", "price", mean_between(50, 200)),
        Expectation(
            "order_items", "shipping_limit_date", has_type("timestamp", "timestamp_ntz")
        ),
        Expectation("geolocation", "geolocation_lat", NOT_CONSTANT),
        Expectation("geolocation", "geolocation_lng", NOT_CONSTANT),
        Expectation("orders", "order_purchase_timestamp", is_fresh(as_of, days=30)),
        Expectation("customers", "customer_zip_code_prefix", has_type("string")),
    )


def freshness_expectations(today: date) -> tuple[Expectation, ...]:
    """Return expectations that each stored silver table was loaded within the last 30 days."""
    return tuple(
        Expectation(model, "loaded_at", is_fresh(today, days=30))
        for model in _NOT_NULL_COLUMNS
    )
