"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, xxhash64

from larder.runtime.small_data import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)

# Oversample each label by this factor so that its quota is filled despite sampling variance and duplicates.
_OVERSAMPLING_FACTOR = 2


class Example(NamedTuple):
    """A labelled text and its sample weight: the number of rows with that label it represents."""

    label: int | str
    text: str
    weight: float


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int, seed: int, max_labels: int = 2
) -> list[Example]:
    """Sample distinct, untruncated texts from (``label``, ``text``) rows, up to ``max_rows`` and ``max_bytes`` total.

    Both limits are split evenly across labels so that rare labels stay represented. Texts that exceed the per-label
    byte quota are never sampled. Rows with a null label are skipped, and null text is treated as empty. Sampling uses
    a seeded hash of the text, so it is independent of partitioning. Raises if there are over ``max_labels`` labels.
    """
    df = df.where(col("label").isNotNull()).select(
        "label", coalesce("text", lit("")).alias("text")
    )
    label_counts = dict(
        collect_bounded(
            df.groupBy("label").count(), min(max_labels, max_rows), "labels"
        )
    )
    if not label_counts:
        return []
    row_quota = max_rows // len(label_counts)
    byte_quota = max_bytes // len(label_counts)
    sampling_rates = create_local_dataframe(
        df.sparkSession,
        [
            (label, _OVERSAMPLING_FACTOR * row_quota / n_rows)
            for label, n_rows in label_counts.items()
        ],
        f"label {df.schema['label'].dataType.simpleString()}, rate double",
    )

    sample_key = xxhash64(lit(seed), "text") / 2.0**64 + 0.5
    text_bytes = octet_length("text")
    window = (
        Window.partitionBy("label")
        .orderBy(sample_key, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled = (
        df.join(broadcast_if_small(sampling_rates, len(label_counts)), "label")
        .where((sample_key < col("rate")) & (text_bytes <= byte_quota))
        .select("label", "text")
        .distinct()
        .withColumn(
            "fits",
            (count("*").over(window) <= row_quota)
            & (F.sum(text_bytes).over(window) <= byte_quota),
        )
        .where("fits")
        .collect()
    )
    sample_counts = Counter(row.label for row in sampled)
    return sorted(
        Example(row.label, row.text, label_counts[row.label] / sample_counts[row.label])
        for row in sampled
    )
