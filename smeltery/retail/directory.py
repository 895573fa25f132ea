"""Clean and deduplicate customer, seller and geolocation data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, median, struct, trim

from smeltery.functions.numbers import to_minor_units
from smeltery.functions.text import (
    collapse_spaces,
    fold_accents,
    lower_trimmed,
    upper_trimmed,
    zero_padded,
)
from smeltery.operators.dedupe import first_per_key, ascending_nulls_last
from smeltery.operators.joins import lookup_join
from smeltery.operators.quantiles import exact_quantiles
from smeltery.operators.reshape import with_columns_evaluated_once

# Brazil's state codes, bounding box in degrees and lowest ZIP prefix.
STATES = tuple(
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
)
LATITUDES, LONGITUDES = (-34, 5), (-74, -34)
MIN_ZIP = "01000"

ZIP_DIGITS = 5
MAX_POINTS_PER_TASK = 100_000

_COORDINATE_DECIMALS = 8


def clean_customers(raw: DataFrame) -> DataFrame:
    """Standardize customers and deduplicate by customer ID."""
    customers = raw.filter(
        "customer_id IS NOT NULL AND customer_unique_id IS NOT NULL"
    ).select(
        "customer_id",
        "customer_unique_id",
        col("customer_zip_code_prefix").cast("string"),
        lower_trimmed("customer_city").alias("customer_city"),
        upper_trimmed("customer_state").alias("customer_state"),
    )
    return first_per_key(
        customers, ["customer_id"], ascending_nulls_last(*customers.columns[1:])
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Deduplicate sellers by ID, then by ZIP prefix, and keep those with a valid address."""
    zip_col = "seller_zip_code_prefix"
    sellers = raw.dropna().select(
        trim("seller_id").alias("seller_id"),
        zero_padded(col(zip_col), ZIP_DIGITS).alias(zip_col),
        upper_trimmed("seller_state").alias("seller_state"),
        collapse_spaces(lower_trimmed("seller_city")).alias("seller_city"),
    )
    address_order = ascending_nulls_last(zip_col, "seller_city", "seller_state")
    unique_sellers = first_per_key(sellers, ["seller_id"], address_order)
    return (
        first_per_key(unique_sellers, [zip_col], ascending_nulls_last("seller_id"))
        .filter("seller_id != '' AND seller_city != ''")
        .filter((col(zip_col) >= MIN_ZIP) & col("seller_state").isin(*STATES))
    )


def clean_geolocation(
    raw: DataFrame, one_task_points: int = MAX_POINTS_PER_TASK
) -> DataFrame:
    """Return the place with the most distinct points per ZIP prefix, with its median coordinates."""
    points = _distinct_points(raw)
    places = first_per_key(
        points.groupBy("place").agg(count("*").alias("points")),
        ["place.zip"],
        [desc("points"), asc("place")],
    )
    return _median_points(points, places, one_task_points).select(
        col("place.zip").alias("geolocation_zip_code_prefix"),
        (col("lat") / 10**_COORDINATE_DECIMALS).alias("geolocation_lat"),
        (col("lng") / 10**_COORDINATE_DECIMALS).alias("geolocation_lng"),
        fold_accents("place.city").alias("geolocation_city"),
        col("place.city").alias("geolocation_city_original"),
        col("place.state").alias("geolocation_state"),
        col("points").alias("duplicate_count"),
    )


def _distinct_points(raw: DataFrame) -> DataFrame:
    """Return distinct points within the bounding box, with coordinates as fixed-point integers."""
    decimal_type = f"decimal(11,{_COORDINATE_DECIMALS})"
    coordinates = {
        axis: col(f"geolocation_{axis}").try_cast(decimal_type)
        for axis in ("lat", "lng")
    }
    return (
        with_columns_evaluated_once(raw.dropna(), coordinates)
        .filter(col("lat").between(*LATITUDES) & col("lng").between(*LONGITUDES))
        .select(
            zero_padded(col("geolocation_zip_code_prefix"), ZIP_DIGITS).alias("zip"),
            trim("geolocation_city").alias("city"),
            upper_trimmed("geolocation_state").alias("state"),
            *(
                to_minor_units(col(axis), _COORDINATE_DECIMALS).alias(axis)
                for axis in coordinates
            ),
        )
        .filter("city != '' AND state != ''")
        .distinct()
        .select(struct("zip", "city", "state").alias("place"), "lat", "lng")
    )


def _median_points(
    points: DataFrame, places: DataFrame, one_task_points: int
) -> DataFrame:
    """Compute the median coordinates of each place.

    Spark's ``median`` holds each group in memory, so large groups use distributed exact quantiles.
    """
    is_large_group = col("points") > one_task_points
    small_group_medians = (
        lookup_join(points, places.filter(~is_large_group), "place", "inner")
        .groupBy("place", "points")
        .agg(median("lat").alias("lat"), median("lng").alias("lng"))
    )
    coordinates = lookup_join(
        points, places.filter(is_large_group), "place", "inner"
    ).unpivot(["place", "points"], ["lat", "lng"], "axis", "value")
    large_group_medians = (
        exact_quantiles(
            coordinates, col("value"), {"median": 0.5}, ["place", "points", "axis"]
        )
        .groupBy("place", "points")
        .pivot("axis", ["lat", "lng"])
        .max("median")
    )
    return small_group_medians.unionByName(large_group_medians)
