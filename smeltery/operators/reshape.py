"""Reshaping operators: expand arrays into rows or numbered columns, and repeat rows by count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    struct,
    zeroifnull,
)

COPIES_PER_TASK = 100_000


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced later.

    Predicate pushdown inlines projected expressions into the filter, which repeats expensive
    parsing. Spark cannot push such a filter past a generator, so a single-row one is used here.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(columns_struct)))


def explode_with_position(
    df: DataFrame,
    array_col: Column | str,
    position_col: str,
    element_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its one-based position.

    If ``keep_empty`` is set, null or empty arrays yield a row with position 0 and a null element.
    """
    # For an inner explode, Spark adds an empty-array filter that would evaluate the array twice.
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias(position_col, element_col)
    ).withColumn(position_col, zeroifnull(col(position_col) + 1))
    return exploded_df if keep_empty else exploded_df.filter(col(position_col) > 0)


def get_max_array_lengths(df: DataFrame, *array_cols: str) -> dict[str, int]:
    """Return the maximum length of each array column, or 0 for empty input."""
    max_lengths = df.agg(
        *(F.max(array_size(name)).alias(name) for name in array_cols)
    ).first()
    return {name: max_lengths[name] or 0 for name in array_cols}


def array_to_columns(
    array_col: str, num_elements: int, name_templates: Mapping[str, str | None]
) -> dict[str, Column]:
    """Expand an array into numbered columns. Positions past the end of the array are null.

    ``name_templates`` maps a column name template such as ``'Price_{}'`` to the struct field to
    extract from each element, or to None for the element itself.
    """
    columns = {}
    for index in range(num_elements):
        element = get(array_col, index)
        for template, field in name_templates.items():
            columns[template.format(index + 1)] = (
                element if field is None else element[field]
            )
    return columns


def repeat_rows(
    df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``copy_no``.

    Rows with more than ``per_task`` copies are first split into chunks and repartitioned, so that
    no single task has to write all copies of a skewed row. Other rows are not shuffled.
    """
    count = col(count_col).cast("bigint")
    one = lit(1).cast("bigint")
    regular_df = df.filter(count.between(1, per_task)).withColumn("_from", one)
    skewed_df = (
        df.filter(count > per_task)
        .withColumn("_from", explode(sequence(one, count, one * per_task)))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_from"
        )
    )
    copy_numbers = sequence("_from", least(col("_from") + (per_task - 1), count))
    return (
        regular_df.unionByName(skewed_df)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_from", count_col)
    )
