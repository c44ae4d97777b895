"""Tests for URL rules against hand-written cases, and n-gram language models against a recursive reference."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from larder.llm.url_filter import UrlRule, keep_allowed_urls, with_url_classification
from larder.runtime import small_data
from tests.comparison import to_sorted_rows
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule("block", "test", "/"),
    UrlRule("allow", "good.test", "/"),
    UrlRule("block", "good.test", "/ads/"),
]

# All test URLs are synthetic. Each one below maps to its expected (host, path, rule).
EDGE_CASE_URLS = {
    "HTTP://WWW.Good.TEST/Ads/x?q=/ads/#/ads/": (
        "www.good.test",
        "/Ads/x",
        "good.test/",
    ),
    "http://good.test/ads/": ("good.test", "/ads/", "good.test/ads/"),
    "http://notgood.test/": ("notgood.test", "/", "test/"),
    "http://good.test?next=http://a.test/": ("good.test", "", None),
    "http://good.test:80/": ("good.test:80", "/", None),
    "x?://É😀.contest/a\nb": ("É😀.contest", "/a\nb", None),
    "http://a.example/" + "long/" * 20_000: ("a.example", "/" + "long/" * 20_000, None),
    "good.test/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def generate_url(rng: random.Random, is_benign: bool, domain: str) -> str:
    words = (
        ["library", "science", "history", "article"]
        if is_benign
        else ["casino77", "x-pills", "win$$", "b0nus"]
    )
    return f"https://{rng.choice(words)}.{domain}/{'/'.join(rng.choices(words, k=5))}"


def reference_log_likelihood(url: str, ngram_counts: dict[str, Counter]) -> float:
    def probability(context: str, char: str) -> float:
        backoff = probability(context[1:], char) if context else 1 / 256
        counts = ngram_counts[context]
        return (
            (counts[char] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts.total() >= 3
            else backoff
        )

    return sum(math.log(probability(*ngram)) for ngram in steps(url)) / (len(url) + 1)


def steps(url: str) -> list[tuple[str, str]]:
    padded = "\x02" * 4 + url.lower() + "\x03"
    return [(padded[end - 4 : end], padded[end]) for end in range(4, len(padded))]


@pytest.fixture(scope="module")
def urls() -> list:
    rng = random.Random(1)
    matched_urls = [
        generate_url(rng, n % 2, "good.test" if n % 2 else "test") for n in range(200)
    ]
    return [
        *(generate_url(rng, n % 2, "example") for n in range(100)),
        *matched_urls,
        *EDGE_CASE_URLS,
        *matched_urls[:1] * 150,
    ]


@pytest.fixture(scope="module")
def judged(frame, urls) -> list:
    classified_df = with_url_classification(frame(PAGE_SCHEMA, enumerate(urls)), RULES)
    assert not re.search(
        "Python|Arrow|Pandas",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )
    return [row.judgement for row in sorted(classified_df.collect())]


def test_parses_host_and_path_and_applies_longest_matching_rule(urls, judged):
    assert {
        url: tuple(result[:3])
        for url, result in zip(urls, judged)
        if url in EDGE_CASE_URLS
    } == EDGE_CASE_URLS
    verdicts = {rule.host + rule.path: rule.verdict for rule in RULES}
    assert all(
        result.verdict
        == verdicts.get(result.rule, ["block", "allow"][result.p_allow >= 0.5])
        for result in judged
    )


def test_log_likelihood_ratios_match_recursive_reference(urls, judged):
    ngram_counts = {"allow": defaultdict(Counter), "block": defaultdict(Counter)}
    for url, result in dict(zip(urls, judged)).items():
        for context, char in (
            steps(url) if result.rule and zlib.crc32(url.encode()) % 5 else ()
        ):
            for start in range(5):
                ngram_counts[result.verdict][context[start:]][char] += 1

    for url, result in zip(urls, judged):
        allow_score, block_score = (
            reference_log_likelihood(url or "", model)
            for model in ngram_counts.values()
        )
        assert result.log_ratio == pytest.approx(allow_score - block_score, abs=1e-6)


def test_unmatched_urls_fall_back_to_model_prediction(judged):
    assert [result.verdict for result in judged[:100]] == ["block", "allow"] * 50


def test_filter_preserves_columns_and_results_with_broadcast_disabled(
    frame, urls, judged, monkeypatch
):
    monkeypatch.setattr(small_data, "BROADCAST_ROW_LIMIT", 0)
    allowed_df = keep_allowed_urls(
        with_conflicting_columns(frame(PAGE_SCHEMA, ((None, url) for url in urls))),
        RULES,
    )
    expected = [
        (None, url, *CONFLICTING_COLUMN_NAMES)
        for url, result in zip(urls, judged)
        if result.verdict == "allow"
    ]
    assert Counter(to_sorted_rows(allowed_df)) == Counter(expected)


def test_unmatched_urls_default_to_allow_without_examples_of_both_classes(frame):
    pages_df = frame(PAGE_SCHEMA, [(1, "http://a.test/"), (2, "http://a.example/")])
    result_df = with_url_classification(pages_df, RULES).select(
        "page_id", "judgement.verdict", "judgement.p_allow"
    )
    assert to_sorted_rows(result_df) == [(1, "block", 0.5), (2, "allow", 0.5)]
    assert keep_allowed_urls(frame(PAGE_SCHEMA, []), []).isEmpty()


def test_trains_on_labeled_examples_without_rules(frame, urls):
    rng = random.Random(2)
    examples = [
        (generate_url(rng, n % 2, "test"), "allow" if n % 2 else "block")
        for n in range(200)
    ]
    conflicting_examples = [
        (url, "allow") for url, verdict in examples if verdict == "block"
    ]
    invalid_examples = [(None, "block"), (urls[0], "unsure"), (urls[1], None)]
    examples_df = frame(
        "url string, verdict string", examples + conflicting_examples + invalid_examples
    )
    allowed_df = keep_allowed_urls(
        frame(PAGE_SCHEMA, enumerate(urls[:100])), [], examples=examples_df
    )
    assert sorted(row.page_id for row in allowed_df.collect()) == list(range(1, 100, 2))
