"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from larder.cli import get_named_queries
from larder.ml.prediction import predict_proba
from larder.operators.sampling import with_tickets
from larder.sources.tables import read_table

QUERIES = get_named_queries()

# Maximum number of shuffles allowed per query.
SHUFFLE_BUDGET = {
    "normalize_headers": 0,
    "select_features": 0,
    "assemble_features": 0,
    "validate_requests": 1,
    "prepare_requests": 1,
    "input_summary": 1,
    "one_hot_encode": 1,
    "request_attribute_conflicts": 1,
    "risk_class_and_action": 1,
    "null_counts_by_center": 1,
    "form_rule_coverage": 1,
    "unmatched_keys": 1,
    "request_demand_history": 1,
    "classification_report": 2,
    "riskiest_meals_per_center": 2,
    "cutoff_sweep": 3,
    "model_disagreement": 4,
}


def get_physical_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SHUFFLE_BUDGET)
def test_plan_meets_shuffle_budget_without_python_udfs_or_cross_joins(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert count_shuffles(plan) <= SHUFFLE_BUDGET[name]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    assert "ReadSchema: struct<num_orders:int>" in get_physical_plan(
        QUERIES["class_distribution"](spark, awkward_dir)
    )
    plan = get_physical_plan(QUERIES["confusion_matrix"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<score_id:bigint,model_name:string,logged_p:double,actual:int>"
        in plan
    )
    assert re.search(r"PushedFilters:.*In\(actual", plan)


def test_scoring_does_not_shuffle(spark, learnable_dir, model):
    assert (
        count_shuffles(
            get_physical_plan(
                predict_proba(model, read_table(spark, learnable_dir, "score_requests"))
            )
        )
        == 0
    )


def test_large_duplicate_group_is_spread_across_partitions(spark):
    duplicates_df = with_tickets(spark.range(400_000).select(lit(1).alias("id")))
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert len(partition_sizes) >= min(spark.sparkContext.defaultParallelism, 4)
