"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from larder.llm.tables import read_corpus_table
from larder.runtime.scratch import materialize_parquet
from larder.sources.tables import table_path
from tests.comparison import to_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

GOOD = range(150)
JUNK = range(200, 240)
COPIES = range(300, 310)
LEAKS = range(400, 405)
LONG, BLANK = 500, (600, 601)


def write_corpus(frame, corpus_dir, documents, labels, benchmark_items) -> str:
    tables = {
        "documents": with_conflicting_columns(frame(DOCUMENT_SCHEMA, documents)),
        "labels": frame("doc_id long, quality int", labels),
        "benchmark": frame("item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(corpus_dir), name))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, frame, tmp_path_factory) -> dict[str, list[tuple]]:
    """Return the output rows of each pipeline stage, keyed by stage name."""
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 40)
    texts = {n: generate_text(rng, rng.randrange(60, 300)) for n in (*GOOD, None)}
    # Deliberately corrupt the text to create low-quality documents.
    texts |= {n: generate_text(rng, 100).upper().replace(" ", "!! ") for n in JUNK}
    texts |= {n: texts[n - COPIES.start].capitalize() + " " for n in COPIES}
    texts |= {
        n: f"{generate_text(rng, 100)} {benchmark_text} {generate_text(rng, 100)}"
        for n in LEAKS
    }
    texts |= {LONG: generate_text(rng, 50_000), **dict(zip(BLANK, (None, "")))}
    documents = [
        (n, text, None, "long" if n == LONG else rng.choice(["a", "b", None]))
        for n, text in texts.items()
    ]
    labels = [(n, int(n in GOOD)) for n in (*GOOD[::2], *JUNK[::2], *BLANK)]
    corpus_dir = write_corpus(
        frame,
        tmp_path_factory.mktemp("corpus"),
        documents + documents[:3],
        labels,
        [(1, benchmark_text)],
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_parquet(stage(spark, docs_df, corpus_dir), name)
        results[name] = to_sorted_rows(docs_df)
    return results


def ids(rows: list[tuple]) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_filter_removes_only_targeted_documents(stages):
    assert ids(stages["quality_classifier"]) == Counter(
        [None, LONG, *GOOD, *GOOD[:3], *COPIES, *LEAKS]
    )
    assert ids(stages["simhash_near_dedup"]) == Counter([None, LONG, *GOOD, *LEAKS])
    assert ids(stages["benchmark_decontamination"]) == Counter([None, LONG, *GOOD])


def test_mixing_upsamples_clean_documents_and_sharding_preserves_rows(stages):
    mixed = stages["source_mixing"]
    sharded = stages["sharding"]
    assert (
        set(mixed) <= set(stages["benchmark_decontamination"])
        and max(ids(mixed).values()) == 2
    )
    assert {row[4:] for row in mixed} == {CONFLICTING_COLUMN_NAMES}
    assert [row[:-2] for row in sharded] == mixed
    assert sorted(slot * 16 + shard for *_, shard, slot in sharded) == list(
        range(len(mixed))
    )


def test_empty_corpus_produces_empty_shards(spark, frame, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(frame, tmp_path, [], [], []))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]
