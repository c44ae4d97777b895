"""Command-line interface with one subcommand per job, plus one for running named queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder import queries
from larder.ml.classifiers import untuned_classifiers
from larder.ml.persistence import save_model
from larder.ml.training import MAX_SLOTS
from larder.ml.tuning import ForestGrid
from larder.operators.labels import labeled_demand
from larder.operators.request_form import RequestForm
from larder.plans.consolidation import consolidate_demand
from larder.plans.corrections import merge_updates
from larder.plans.end_to_end import files_to_scores
from larder.plans.ingest import ingest_files
from larder.plans.scoring import score_form_requests, score_requests
from larder.plans.search import ForestSearch
from larder.plans.training import fit_from_untyped_csv, train_and_publish
from larder.runtime.session import build_session
from larder.sources.csv_files import read_delivered_files
from larder.sources.inputs import INPUT_FORMATS, read_input, read_inputs
from larder.streaming.demand import (
    follow_files,
    follow_updates,
    run_weekly_waste_stream,
)
from larder.streaming.feeds import read_folder_stream
from larder.streaming.monitoring import follow_metrics
from larder.streaming.requests import follow_scores, follow_violations

_TABLE_OPTIONS = {
    "demand": "the demand table",
    "meals": "the meal dimension",
    "centers": "the centre dimension",
    "requests": "the scoring requests",
    "updates": "the corrections and late offerings",
}
_PATH_OPTIONS = {
    **_TABLE_OPTIONS,
    "files": "a folder of CSV files as the centres deliver them",
    "deliveries": "a Parquet table with a row per delivered file",
    "inbox": "the folder in which the stream's Parquet files arrive",
    "model": "the folder of a saved model",
    "output": "the folder that the job keeps its results in",
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``larder.queries`` that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_query = list(inspect.signature(func).parameters) == ["spark", "data_dir"]
            if (
                is_query
                and func.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries_by_name[name] = func
    return queries_by_name


def _build_forest_grid(args: argparse.Namespace) -> ForestGrid:
    return ForestGrid(args.trees, args.depths, args.min_leaf, args.max_bins)


def _read_dimensions(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    meals_df = read_input(spark, args.meals, "meal_info", args.format)
    return meals_df, read_input(spark, args.centers, "center_info", args.format)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile and label demand, compare classifiers, tune a random forest, and save the reports and the model."""
    paths = (args.demand, args.meals, args.centers)
    classifiers = untuned_classifiers(args.max_bins, args.max_fit_rows)
    return train_and_publish(
        spark,
        *paths,
        args.output,
        args.format,
        classifiers,
        _build_forest_grid(args),
        args.max_slots,
    )


def _fit_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer the schemas of three CSV inputs, fit the untuned classifiers and save each under its name."""
    models, report_df = fit_from_untyped_csv(
        spark, args.demand, args.meals, args.centers
    )
    for name, model in models.items():
        save_model(spark, model, f"{args.output}/{name}")
    return report_df


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune and save a random forest. Rerun with the same inputs to resume an interrupted search."""
    search = ForestSearch(spark, args.output)
    search.start(
        labeled_demand(
            *read_inputs(spark, args.demand, args.meals, args.centers, args.format)
        ),
        _build_forest_grid(args),
    )
    search.resume()
    return search.scores()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate requests and score them with a saved model."""
    form = RequestForm.from_dimensions(*_read_dimensions(spark, args))
    return score_requests(
        spark, args.model, args.requests, args.output, form, args.format
    )


def _answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fill missing request fields with the form's defaults and score the requests with a saved model."""
    form = RequestForm.from_dimensions(*_read_dimensions(spark, args))
    return score_form_requests(
        spark, args.model, args.requests, args.output, form, args.format
    )


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Combine stored demand, delivered files and corrections into one labelled row per offering."""
    paths = (args.demand, args.deliveries, args.updates, args.meals, args.centers)
    return consolidate_demand(spark, *paths, args.output, args.format)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load newly delivered files into a typed table, quarantining invalid files and lines."""
    return ingest_files(read_delivered_files(spark, args.files), args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert corrections and late offerings into stored demand."""
    updates_df = read_input(spark, args.updates, "demand_updates", args.format)
    return merge_updates(
        read_input(spark, args.demand, "demand", args.format), [updates_df], args.output
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the restartable end-to-end pipeline from delivered files to scored requests."""
    files_df = read_delivered_files(spark, args.files)
    return files_to_scores(
        files_df,
        *_read_dimensions(spark, args),
        args.requests,
        args.output,
        _build_forest_grid(args),
        args.format,
    )


def _follow_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream delivered files into a table deduplicated by offering."""
    return follow_files(
        read_folder_stream(spark, args.inbox, "demand_files"),
        args.output,
        args.interval,
    )


def _follow_updates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream corrections into a table of each offering's latest version."""
    return follow_updates(
        read_folder_stream(spark, args.inbox, "demand_updates"),
        args.output,
        args.interval,
    )


def _follow_waste(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream new demand into weekly high-waste counts, using median historical demand as the threshold."""
    history_df = read_input(spark, args.demand, "demand", args.format)
    meals_df = read_input(spark, args.meals, "meal_info", args.format)
    return run_weekly_waste_stream(
        read_folder_stream(spark, args.inbox, "demand"),
        history_df,
        meals_df,
        args.output,
        args.interval,
    )


def _follow_scores(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score each request in a stream exactly once with a saved model."""
    return follow_scores(
        read_folder_stream(spark, args.inbox, "score_requests"),
        args.model,
        args.output,
        args.interval,
    )


def _follow_violations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count daily violations of the form's validation rules in a stream of requests."""
    form = RequestForm.from_dimensions(*_read_dimensions(spark, args))
    return follow_violations(
        read_folder_stream(spark, args.inbox, "score_requests"),
        form,
        args.output,
        args.interval,
    )


def _follow_metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute each model's daily accuracy and F1 from a stream of logged scores."""
    return follow_metrics(
        read_folder_stream(spark, args.inbox, "score_log"), args.output, args.interval
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    result_df = get_named_queries()[args.name](spark, args.data)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "larder", description="Meal-demand analytics and waste-risk scoring."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit sets"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str,
        handler: Callable,
        path_options: Sequence[str],
        with_tuning: bool = False,
        csv_only: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=_PATH_OPTIONS[option]
            )
        if "inbox" in path_options:
            subparser.add_argument(
                "--interval", help="such as '1 minute'; without it, catch up and stop"
            )
        if _TABLE_OPTIONS.keys() & path_options and not csv_only:
            subparser.add_argument(
                "--format",
                choices=INPUT_FORMATS,
                default="parquet",
                help="of the tables read",
            )
        if with_tuning:
            subparser.add_argument(
                "--trees",
                type=int,
                nargs="+",
                default=ForestGrid.n_trees,
                help="sizes to try",
            )
            subparser.add_argument(
                "--depths",
                type=int,
                nargs="+",
                default=ForestGrid.max_depths,
                help="to try",
            )
            subparser.add_argument(
                "--min-leaf",
                type=int,
                default=ForestGrid.min_leaf,
                help="rows in a leaf",
            )
            subparser.add_argument(
                "--max-bins",
                type=int,
                default=ForestGrid.max_bins,
                help="per numeric feature",
            )
        return subparser

    train_parser = add_command(
        "train", _train, ["demand", "meals", "centers", "output"], with_tuning=True
    )
    train_parser.add_argument(
        "--max-fit-rows",
        type=int,
        help="that the untuned forest is fitted on; by default all",
    )
    train_parser.add_argument(
        "--max-slots",
        type=int,
        default=MAX_SLOTS,
        help="categories that a model may hold",
    )
    add_command(
        "fit-csv", _fit_csv, ["demand", "meals", "centers", "output"], csv_only=True
    )
    add_command(
        "search", _search, ["demand", "meals", "centers", "output"], with_tuning=True
    )
    add_command("score", _score, ["model", "requests", "meals", "centers", "output"])
    add_command("answer", _answer, ["model", "requests", "meals", "centers", "output"])
    add_command(
        "consolidate",
        _consolidate,
        ["demand", "deliveries", "updates", "meals", "centers", "output"],
    )
    add_command("ingest", _ingest, ["files", "output"])
    add_command("merge", _merge, ["demand", "updates", "output"])
    add_command(
        "run",
        _run,
        ["files", "meals", "centers", "requests", "output"],
        with_tuning=True,
    )
    add_command("follow-files", _follow_files, ["inbox", "output"])
    add_command("follow-updates", _follow_updates, ["inbox", "output"])
    add_command("follow-waste", _follow_waste, ["inbox", "demand", "meals", "output"])
    add_command("follow-scores", _follow_scores, ["inbox", "model", "output"])
    add_command(
        "follow-violations", _follow_violations, ["inbox", "meals", "centers", "output"]
    )
    add_command("follow-metrics", _follow_metrics, ["inbox", "output"])
    query_parser = add_command("query", _query, [])
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="see the list command",
    )
    query_parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder of <table>.parquet inputs",
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder to write the result to as Parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, show the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30} {query.__doc__}"
                for name, query in sorted(get_named_queries().items())
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        args.run(build_session(f"larder {args.command}", args.master), args).show(
            truncate=40
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"larder: {error}", file=sys.stderr)
        return 1
    return 0
