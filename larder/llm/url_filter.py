"""Rule-based URL filtering, with character-level language models as the fallback when no rule matches.

The rules and any labelled examples supply allowed and blocked URLs. Each class trains a variable-order Markov model
with Witten-Bell smoothing. A URL's score is its per-character log-likelihood ratio under the two models, calibrated
to a probability on held-out URLs. The models are stored as tables: counting, smoothing and scoring are
all DataFrame operations, and no Python runs on the executors.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    struct,
    tanh,
    translate,
    var_pop,
    when,
)

from larder.operators.naming import unique_column_name
from larder.runtime.scratch import materialize_parquet
from larder.runtime.skew import skew_aware_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")
MAX_ORDER = 4
MIN_CONTEXT_COUNT = 3

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATE_ONE_IN = 5
_MIN_VARIANCE = 1e-4

# Log ratios are summed as fixed-point integers at this scale, so the result does not depend on summation order.
_UNITS_PER_NAT = 10**9


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _best_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Ties go to the first rule listed."""
    branches = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in VERDICTS:
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}.")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path).alias("name")
        verdict = lit(rule.verdict).alias("verdict")
        branches.append(when(is_match, struct(name, verdict)))
    return coalesce(*branches, lit(None).cast("struct<name: string, verdict: string>"))


def _explode_ngrams(url: Column, max_order: int) -> Column:
    """Emit one n-gram per URL character and one for the end marker, each with ``max_order`` preceding characters."""
    padded = concat(lit(_START * max_order), lower(url), lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    ).alias("gram")


def _gram_log_ratios(urls: DataFrame, max_order: int, min_count: int) -> DataFrame:
    """Return (``gram``, ``uses``, ``log_ratio``) for every URL n-gram, training on rows with a non-null ``teaches``.

    For a context followed by N characters, T of them distinct, a character seen c times has probability
    (c + T * its lower-order probability) / (N + T). A context seen fewer than ``min_count``
    times backs off entirely to the next shorter context, which makes the order variable.
    """
    train_counts = [
        count_if(col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    ngrams = urls.select("teaches", _explode_ngrams(col("url"), max_order)).groupBy(
        "gram"
    )
    ngrams = materialize_parquet(
        ngrams.agg(count("*").alias("uses"), *train_counts), "url-grams"
    )
    suffixes = ngrams.withColumn("order", explode(sequence(lit(0), lit(max_order))))
    suffixes = suffixes.withColumn("tail", right("gram", col("order") + 1))

    # Each context has at most one row per character in the alphabet, so window partitions stay small.
    context_window = Window.partitionBy(left("tail", length("tail") - 1))

    def compute_smoothing_terms(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        n_distinct = count_if(col(verdict) > 0).over(context_window)
        discounted_prob = when(
            total >= min_count, col(verdict) / (total + n_distinct)
        ).otherwise(0.0)
        backoff_weight = when(
            total >= min_count, n_distinct / (total + n_distinct)
        ).otherwise(1.0)
        return struct(
            discounted_prob.alias("own"), backoff_weight.alias("passed_on")
        ).alias(verdict)

    counts = suffixes.groupBy("tail").agg(
        count("*").alias("n_grams"), *(F.sum(name).alias(name) for name in VERDICTS)
    )
    model = materialize_parquet(
        counts.select("tail", "n_grams", *map(compute_smoothing_terms, VERDICTS)),
        "url-model",
    )

    def compute_log_prob(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            return (
                level[verdict]["own"] + level[verdict]["passed_on"] * lower_order_prob
            )

        return log(aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate))

    log_ratio = F.round(
        (compute_log_prob(ALLOW) - compute_log_prob(BLOCK)) * _UNITS_PER_NAT
    ).cast("long")
    ratios = (
        skew_aware_join(suffixes.drop(*VERDICTS), model, ["tail"], "n_grams")
        .groupBy("gram", "uses")
        .agg(array_sort(collect_list(struct("order", *VERDICTS))).alias("levels"))
        .select("gram", "uses", log_ratio.alias("log_ratio"))
    )
    return materialize_parquet(ratios, "url-ratios")


def _allow_probability(scored: DataFrame) -> Column:
    """Calibrate ``log_ratio`` to a probability using two Gaussians with a shared variance and equal priors.

    If the held-out set is missing a class or does not separate the classes, the raw ratio is used as the log-odds.
    If either class has no training data, the models are uninformative and the probability is 0.5.
    """
    held_out = when(col("teaches").isNull(), col("log_ratio"))
    aggs = (
        count("teaches").alias("n_taught"),
        avg(held_out).alias("mean"),
        var_pop(held_out).alias("variance"),
    )
    stats_by_verdict = {
        row.known: row for row in scored.groupBy("known").agg(*aggs).collect()
    }
    allowed, blocked = (stats_by_verdict.get(verdict) for verdict in VERDICTS)
    if not (allowed and blocked and allowed.n_taught and blocked.n_taught):
        return lit(0.5)
    log_odds = col("log_ratio")
    if (
        allowed.mean is not None
        and blocked.mean is not None
        and allowed.mean > blocked.mean
    ):
        variance = max((allowed.variance + blocked.variance) / 2, _MIN_VARIANCE)
        log_odds = (log_odds - (allowed.mean + blocked.mean) / 2) * (
            (allowed.mean - blocked.mean) / variance
        )
    return F.round(0.5 + 0.5 * tanh(log_odds / 2), 9)


def _distinct_urls(
    pages: DataFrame, rules: Sequence[UrlRule], examples: DataFrame | None
) -> DataFrame:
    """Return each distinct ``url`` with its page count (``uses``), matching ``rule`` and label (``known``).

    Null page URLs are treated as empty. ``teaches`` is the training label, null for URLs held out for calibration.
    """
    url = col("url")
    verdict = col("verdict")
    is_rejected = col("is_rejected")
    urls = pages.select(
        coalesce(url, lit("")).alias("url"),
        lit(None).cast("boolean").alias("is_rejected"),
    )
    if examples is not None:
        urls = urls.union(
            examples.where(url.isNotNull() & verdict.isin(*VERDICTS)).select(
                url, verdict == BLOCK
            )
        )
    is_held_out = crc32(url.cast("binary")) % _CALIBRATE_ONE_IN == 0
    return materialize_parquet(
        urls.groupBy("url")
        .agg(
            count_if(is_rejected.isNull()).alias("uses"),
            bool_or(is_rejected).alias("is_rejected"),
        )
        .withColumns(
            {
                "host": url_host(url),
                "path": url_path(url),
                "number": monotonically_increasing_id(),
            }
        )
        .withColumn("rule", _best_matching_rule(col("host"), col("path"), rules))
        .withColumn(
            "known",
            coalesce(
                "rule.verdict", when(is_rejected, BLOCK).when(~is_rejected, ALLOW)
            ),
        )
        .withColumn("teaches", when(~is_held_out, col("known")))
        .drop("is_rejected"),
        "urls",
    )


def _classify_urls(
    urls: DataFrame, min_probability: float, max_order: int, min_count: int
) -> DataFrame:
    """Classify each ``url`` used by at least one page, returning it with its ``uses`` and a ``judgement`` struct."""
    ratios = _gram_log_ratios(urls, max_order, min_count)
    mean_ratios = (
        skew_aware_join(
            urls.select("number", _explode_ngrams(col("url"), max_order)),
            ratios,
            ["gram"],
            "uses",
        )
        .groupBy("number")
        .agg((F.sum("log_ratio") / count("*") / _UNITS_PER_NAT).alias("log_ratio"))
    )
    scored = materialize_parquet(urls.join(mean_ratios, "number"), "url-scores")
    p_allow = _allow_probability(scored)
    verdict = coalesce(
        "rule.verdict", when(p_allow >= min_probability, ALLOW).otherwise(BLOCK)
    )
    rule = col("rule.name").alias("rule")
    classification = struct(
        "host",
        "path",
        rule,
        verdict.alias("verdict"),
        "log_ratio",
        p_allow.alias("p_allow"),
    )
    return scored.where(col("uses") > 0).select(
        "url", "uses", classification.alias("judgement")
    )


def with_url_classification(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    output_col: str = "judgement",
    min_probability: float = 0.5,
    max_order: int = MAX_ORDER,
    min_count: int = MIN_CONTEXT_COUNT,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, a struct of ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``p_allow``.

    Each row's full ``url`` takes the verdict of its matching rule. If none matches, it is allowed when ``p_allow`` is
    at least ``min_probability``. All rows are kept, and an existing ``output_col`` is overwritten. Duplicate URLs count
    once in training and get the same result. A null URL is treated as empty, which matches no rule with a host.

    ``examples`` are (``url``, ``verdict``) rows used only as training data, alongside the rule-matched URLs.
    Rules take precedence over examples, 'block' overrides 'allow', and null URLs and other verdicts are ignored.
    ``p_allow`` is 0.5 unless the training data contains both allowed and blocked URLs.
    """
    if max_order < 0 or min_count < 1:
        raise ValueError(
            "Expected a max_order of at least 0 and a min_count of at least 1."
        )
    join_key, count_col, result_col = (
        unique_column_name(pages, prefix) for prefix in ("url", "uses", "found")
    )
    urls = _distinct_urls(pages, rules, examples)
    results = _classify_urls(urls, min_probability, max_order, min_count).toDF(
        join_key, count_col, result_col
    )
    joined = skew_aware_join(
        pages.withColumn(join_key, coalesce("url", lit(""))),
        results,
        [join_key],
        count_col,
    )
    return joined.withColumn(output_col, col(result_col)).drop(join_key, result_col)


def keep_allowed_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_probability: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Filter to the rows that ``with_url_classification`` allows, preserving the input columns."""
    result_col = unique_column_name(pages, "judgement")
    classified = with_url_classification(
        pages, rules, result_col, min_probability, examples=examples
    )
    return classified.where(col(result_col)["verdict"] == ALLOW).drop(result_col)
