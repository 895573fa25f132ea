"""Classification metrics, derived from per-class counts after a single scan of the predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from smeltery.sources.scratch import materialize

_METRICS = ("precision", "recall", "f1_score")


def confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Materialize the count of labelled rows per observed (``label``, ``predicted_label``) pair."""
    return materialize(
        predictions_df.filter(isnotnull("label"))
        .groupBy(col("label").alias("true_label"), "predicted_label")
        .agg(count("*").alias("image_count"))
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Expand ``confusion_counts`` to all pairs of classes, filling missing counts with 0."""
    label_cols = ["true_label", "predicted_label"]
    classes_df = counts_df.select(
        array_union(*map(collect_set, label_cols)).alias("classes")
    )
    class_pairs_df = classes_df.withColumn(label_cols[0], explode("classes")).select(
        label_cols[0], explode("classes").alias(label_cols[1])
    )
    return class_pairs_df.join(counts_df, label_cols, "left").fillna({"image_count": 0})


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    actual_df = counts_df.selectExpr(
        "true_label AS label",
        "image_count AS support",
        "if(true_label = predicted_label, image_count, 0) AS hits",
    )
    predicted_df = counts_df.selectExpr(
        "predicted_label AS label", "image_count AS guesses"
    )
    per_class_df = (
        actual_df.unionByName(predicted_df, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("support", "hits", "guesses")
            )
        )
        .select(
            col("label").cast("string").alias("row_name"),
            _safe_divide("hits", "guesses").alias("precision"),
            _safe_divide("hits", "support").alias("recall"),
            _safe_divide("2 * hits", "guesses + support").alias("f1_score"),
            "support",
        )
    )
    weighted_avgs = {
        name: _safe_divide(f"sum({name} * support)", "sum(support)")
        for name in _METRICS
    }
    summaries = {
        "macro avg": {name: avg(name) for name in _METRICS},
        "weighted avg": weighted_avgs,
        "accuracy": dict.fromkeys(_METRICS, weighted_avgs["recall"]),
    }
    summary_structs = [
        struct(
            lit(row_name).alias("row_name"),
            *(metrics[name].alias(name) for name in _METRICS),
        )
        for row_name, metrics in summaries.items()
    ]
    summary_df = per_class_df.agg(
        array(*summary_structs).alias("lines"), F.sum("support").alias("support")
    )
    return per_class_df.union(
        summary_df.filter("support > 0").select(inline("lines"), "support")
    )


def _safe_divide(numerator: str, denominator: str) -> Column:
    return zeroifnull(try_divide(expr(numerator), expr(denominator)))
