"""Restartable end-to-end pipeline from raw demand files to scored requests."""

import hashlib

from pyspark.sql import DataFrame

from larder.ml.tuning import ForestGrid
from larder.operators.profiling import content_fingerprint
from larder.operators.request_form import RequestForm
from larder.plans.ingest import DemandArchive
from larder.plans.labeling import publish_labeled_demand
from larder.plans.scoring import score_requests
from larder.plans.search import ForestSearch
from larder.sources.tables import Star


def files_to_scores(
    files: DataFrame,
    meals: DataFrame,
    centers: DataFrame,
    requests_path: str,
    folder: str,
    grid: ForestGrid = ForestGrid(),
    input_format: str = "parquet",
) -> DataFrame:
    """Load the files, label their offerings, tune and save a random forest, then validate and score all requests.

    Every step persists its result under ``folder``. Reruns skip already loaded files and completed
    fits. Training restarts when new files arrive, or when a dimension table or the grid changes.
    """
    spark = files.sparkSession
    archive = DemandArchive(spark, f"{folder}/archive")
    archive.load(files)

    digest = hashlib.sha256(
        repr(
            (grid.settings(), content_fingerprint(meals), content_fingerprint(centers))
        ).encode()
    )
    search = ForestSearch(
        spark,
        f"{folder}/search/after-{archive.next_version()}-loads-{digest.hexdigest()[:16]}",
    )
    if not search.is_started():
        labeled = publish_labeled_demand(
            Star(archive.offerings(), meals, centers), f"{folder}/labeled"
        )
        search.start(labeled, grid)
    search.resume()

    form = RequestForm.from_dimensions(meals, centers)
    return score_requests(
        spark, search.model_path, requests_path, f"{folder}/scored", form, input_format
    )
