"""Product cleaning: category translation, missing value imputation and outlier clamping."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, struct, when

from smeltery.functions.text import lower_trimmed
from smeltery.operators.dedupe import first_per_key, ascending_nulls_last
from smeltery.operators.joins import lookup_join, with_totals

UNCATEGORIZED = "uncategorized"

# Clamping bounds for weight (grams) and size (centimetres).
MIN_WEIGHT, MAX_WEIGHT = 10, 50_000
MIN_SIZE, MAX_SIZE = 1, 200

_CATEGORY_COLUMN = "product_category_name"
_WEIGHT_COLUMN = "product_weight_g"
_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
_COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}
_COUNT_COLUMNS = (*_COLUMN_RENAMES.values(), "product_photos_qty")
_IMPUTED_COLUMNS = (*_COLUMN_RENAMES.values(), _WEIGHT_COLUMN, *_SIZE_COLUMNS)


def clean(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Return one row per product with its translated category, cleaned measurements and volume."""
    deduplicated_df = first_per_key(
        raw.filter(isnotnull("product_id")).withColumnsRenamed(_COLUMN_RENAMES),
        ["product_id"],
        ascending_nulls_last(
            _CATEGORY_COLUMN, *_COUNT_COLUMNS, _WEIGHT_COLUMN, *_SIZE_COLUMNS
        ),
    )
    clamped = {_WEIGHT_COLUMN: _clamp_weight(col(_WEIGHT_COLUMN))}
    clamped.update({name: _clamp_size(col(name)) for name in _SIZE_COLUMNS})
    was_clamped = reduce(
        operator.or_, (~col(name).eqNullSafe(value) for name, value in clamped.items())
    )
    volume = reduce(operator.mul, (clamped[name] for name in _SIZE_COLUMNS))
    return _impute_missing_values(
        _translate_categories(deduplicated_df, translation)
    ).select(
        "product_id",
        _CATEGORY_COLUMN,
        *(F.round(name).try_cast("bigint").alias(name) for name in _COUNT_COLUMNS),
        *(value.cast("decimal(10,2)").alias(name) for name, value in clamped.items()),
        volume.cast("decimal(15,2)").alias("product_volume_cm3"),
        (col(_CATEGORY_COLUMN) == UNCATEGORIZED).alias("is_uncategorized"),
        was_clamped.alias("has_outlier_dimensions"),
    )


def _translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    lookup_df = translation.groupBy(
        lower_trimmed(_CATEGORY_COLUMN).alias(_CATEGORY_COLUMN)
    ).agg(F.min(lower_trimmed("product_category_name_english")).alias("english"))
    return lookup_join(
        products.withColumn(_CATEGORY_COLUMN, lower_trimmed(_CATEGORY_COLUMN)),
        lookup_df,
        _CATEGORY_COLUMN,
    ).withColumn(
        _CATEGORY_COLUMN, coalesce("english", _CATEGORY_COLUMN, lit(UNCATEGORIZED))
    )


def _impute_missing_values(products: DataFrame) -> DataFrame:
    """Impute nulls with the category mean, falling back to the global mean.

    Category means only include products with a weight and all three dimensions.
    """
    category_means_df = (
        products.dropna(subset=[_WEIGHT_COLUMN, *_SIZE_COLUMNS])
        .groupBy(_CATEGORY_COLUMN)
        .agg(
            struct(*(avg(name).alias(name) for name in _IMPUTED_COLUMNS)).alias(
                "typical"
            )
        )
    )
    global_means_df = products.agg(
        struct(*(avg(name).alias(name) for name in _IMPUTED_COLUMNS)).alias("mean")
    )
    return (
        with_totals(
            lookup_join(products, category_means_df, _CATEGORY_COLUMN), global_means_df
        )
        .withColumns(
            {
                name: coalesce(name, f"typical.{name}", f"mean.{name}")
                for name in _IMPUTED_COLUMNS
            }
        )
        .fillna({"product_photos_qty": 0})
    )


def _clamp_weight(weight: Column) -> Column:
    below_min = weight < MIN_WEIGHT
    above_max = weight > MAX_WEIGHT
    return when(below_min, MIN_WEIGHT).when(above_max, MAX_WEIGHT).otherwise(weight)


def _clamp_size(size: Column) -> Column:
    # Sizes between 0 and 1 cm are valid for thin products, so they are not clamped.
    return when(size <= 0, MIN_SIZE).when(size > MAX_SIZE, MAX_SIZE).otherwise(size)
