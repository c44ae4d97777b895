"""Threshold-independent ranking metrics: ROC AUC and average precision."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, spark_partition_id, try_divide

from larder.runtime.scratch import materialize_parquet


def ranking_quality(
    scores: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``n_high``, ``n_low``, exact ``roc_auc`` and exact ``average_precision`` per group.

    ``label_col`` is 1 for high (positive) and 0 for low. Labels, scores and group keys must be non-null. Ties count
    half towards the AUC, which is null unless both classes are present. Average precision is null without positives.

    Both metrics need cumulative counts at or above each distinct score. Scores are range-partitioned and each
    partition is summed separately, so a large group is never sorted in a single task.
    """
    is_high = col(label_col) == 1
    score_counts = materialize_parquet(
        scores.groupBy(*by, score_col)
        .agg(count_if(is_high).alias("high"), count_if(~is_high).alias("low"))
        .repartitionByRange(*by, desc(score_col))
        .withColumn("range", spark_partition_id()),
        "score-steps",
    )
    offset_window = Window.partitionBy(*by).orderBy("range")
    partition_offsets = score_counts.groupBy(*by, "range").agg(
        *(
            (F.sum(F.sum(name)).over(offset_window) - F.sum(name)).alias(
                f"{name}_above"
            )
            for name in ("high", "low")
        )
    )

    partition_window = Window.partitionBy(*by, "range").orderBy(desc(score_col))
    cum_high, cum_low = (
        col(f"{name}_above") + F.sum(name).over(partition_window)
        for name in ("high", "low")
    )
    n_high, n_low = F.sum("high"), F.sum("low")
    return (
        score_counts.join(partition_offsets, [*by, "range"])
        .withColumn("wins", col("low") * (cum_high - col("high") / 2))
        .withColumn("precisions", col("high") * (cum_high / (cum_high + cum_low)))
        .groupBy(*by)
        .agg(
            n_high.alias("n_high"),
            n_low.alias("n_low"),
            try_divide(F.sum("wins"), n_high.cast("double") * n_low).alias("roc_auc"),
            try_divide(F.sum("precisions"), n_high).alias("average_precision"),
        )
    )
