"""Tests for selecting the latest record per ID from an archive too large for a full sort."""

from datetime import datetime

from larder.operators import sampling
from larder.plans import ingest
from larder.schemas import DEMAND_COLUMNS


def test_only_rows_with_duplicate_ids_are_compared(spark, frame, tmp_path, monkeypatch):
    def make_csv(ids: range, num_orders: int) -> str:
        # These rows are synthetic.
        return "\n".join(
            [
                ",".join(DEMAND_COLUMNS),
                *(f"{key},1,10,1000,9.5,9.5,0,0,{num_orders}" for key in ids),
            ]
        )

    files = [
        (1, "later.csv", datetime(2022, 1, 2), make_csv(range(5), 7)),
        (2, "first.csv", datetime(2022, 1, 1), make_csv(range(300), 3)),
    ]
    archive = ingest.DemandArchive(spark, str(tmp_path))
    row_counts = []
    latest_per_key = ingest.latest_per_key
    archive.load(
        frame(
            "file_id long, file_name string, received_at timestamp, content string",
            files,
        )
    )

    def spy_latest_per_key(df, keys, order):
        row_counts.append(df.count())
        return latest_per_key(df, keys, order)

    monkeypatch.setattr(sampling, "_DIGESTS_PER_TASK", 100)
    monkeypatch.setattr(ingest, "latest_per_key", spy_latest_per_key)
    actual = sorted(archive.offerings().select("id", "num_orders").collect())
    assert actual == [
        (key, 7 if key < 5 else 3) for key in range(300)
    ] and row_counts == [10]
