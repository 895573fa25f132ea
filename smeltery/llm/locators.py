"""Parquet row lookup by file path and row index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    getbit,
    shiftright,
    struct,
    substring,
)

from smeltery.llm.runtime import store

# Number of bits in a Spark bitmap (4 KB).
_ROWS_PER_BITMAP = 32_768
# Broadcast threshold: 64 MB of bitmaps, covering up to half a billion rows.
_BROADCAST_SPANS = 16_384


def locator(df: DataFrame) -> Column:
    """Return a struct with the ``file`` path and ``row`` index of each row in a Parquet scan."""
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def filter_by_locators(
    df: DataFrame, row_locator: Column, locators_df: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` whose ``row_locator`` is in the single-column ``locators_df``.

    The requested locators are encoded as bitmaps with one bit per row. Up to 64 MB of bitmaps are
    broadcast to avoid shuffling ``df``; above that, ``df`` is shuffled once, keyed by row ranges of
    bounded size. Null locators match nothing, and duplicate locators return their row only once.
    """
    requested = col("asked")
    bitmaps = store(
        locators_df.toDF("asked")
        .groupBy(
            requested["file"].alias("file"), _bitmap_start(requested).alias("span")
        )
        .agg(bitmap_construct_agg(_bit_offset(requested)).alias("bits"))
    )
    in_span = (row_locator["file"] == bitmaps["file"]) & (
        _bitmap_start(row_locator) == bitmaps["span"]
    )
    # Sparse bitmaps compress so well that on-disk size is unsafe for choosing a broadcast join.
    join_strategy = "broadcast" if bitmaps.count() <= _BROADCAST_SPANS else "merge"
    join_condition = in_span & _is_bit_set(bitmaps["bits"], _bit_offset(row_locator))
    return df.join(bitmaps.hint(join_strategy), join_condition, "left_semi")


def _bitmap_start(row_locator: Column) -> Column:
    return row_locator["row"] - _bit_offset(row_locator)


def _bit_offset(row_locator: Column) -> Column:
    return row_locator["row"] % _ROWS_PER_BITMAP


def _is_bit_set(bits: Column, offset: Column) -> Column:
    byte = substring(bits, shiftright(offset, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (offset % 8).cast("int")) == 1
