"""The ready-made corpus queries on the sample data."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from larder.llm import queries
from larder.llm.qgram_filter import normalize
from tests import brute_force
from tests.comparison import assert_same_table, run_queries_concurrently
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substring_dedup import reference_substring_dedup

QUERIES = (
    queries.repeated_substrings,
    queries.quality_scores,
    queries.url_verdicts,
    queries.document_languages,
    queries.simhash_groups,
    queries.source_mix,
    queries.nearest_embeddings,
    queries.benchmark_contamination,
    queries.document_shards,
)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_queries_concurrently(spark, sample_dir, QUERIES)


@pytest.fixture(scope="module")
def with_documents(results, sample_dir):
    """Gives a query's result beside the documents, of which it must have one row each."""
    documents = brute_force.read(sample_dir, "documents")

    def merged(query):
        result = results[query.__name__].result().to_pandas()
        assert sorted(result.doc_id) == sorted(documents.doc_id)
        return documents.merge(result, on="doc_id", suffixes=("", "_found"))

    return merged


def test_quality_is_predicted_for_held_out_documents(with_documents, sample_dir):
    docs = with_documents(queries.quality_scores)
    assert docs.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (docs.predicted == (docs.score >= 0.7)).all()
    tested = docs[docs.held_out].merge(brute_force.read(sample_dir, "labels"))
    assert (tested.predicted == tested.quality).mean() >= 0.9


def test_languages_are_predicted_for_held_out_documents(with_documents):
    docs = with_documents(queries.document_languages)
    assert (
        docs.score.between(0, 1).all()
        and (docs.lang_pred == docs.lang)[docs.held_out].mean() >= 0.95
    )


def test_documents_that_quote_an_item_are_contaminated(with_documents, sample_dir):
    docs = with_documents(queries.benchmark_contamination)
    items = brute_force.read(sample_dir, "benchmark").text
    quoting = [
        any(normalize(item) in normalize(text) for item in items) for text in docs.text
    ]
    assert any(quoting) and docs.contaminated.tolist() == quoting


def test_the_mix_comes_near_every_target(with_documents):
    docs = with_documents(queries.source_mix)
    assert docs["size"].tolist() == [len(text.encode().split()) for text in docs.text]
    assert (docs.taken <= 2 * docs["size"]).all()
    sources = docs.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), largest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(1.5 * docs["size"].sum())
    assert (np.abs(sources.taken - sources.target) <= sources.largest / 2).all()


def test_nearest_embeddings_match_their_sql(results, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_table(results["nearest_embeddings"].result(), expected)


def test_every_text_arrives_in_a_shard_unchanged(with_documents):
    docs = with_documents(queries.document_shards)
    texts = docs.text.str.encode("utf-8")
    assert list(zip(docs["size"], docs.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert sorted(docs.slot * queries.N_SHARDS + docs.shard) == list(range(len(docs)))


def test_every_page_gets_a_verdict(results, sample_dir):
    pages = brute_force.read(sample_dir, "pages").merge(
        results["url_verdicts"].result().to_pandas(), how="left"
    )
    assert set(pages.verdict) == {"allow", "block"}
    on_net = pages[pages.url.str.contains(".example.net/", regex=False)]
    assert (on_net.verdict == "allow").equals(on_net.path.str.startswith("/en/"))


def test_repeated_substrings_are_those_of_counting_all_windows(with_documents):
    docs = with_documents(queries.repeated_substrings)
    expected = [
        [doc_id, n_bytes, n_bytes - len(kept), len(spans), sha256(kept).hexdigest()]
        for doc_id, n_bytes, spans, kept in reference_substring_dedup(
            list(zip(docs.doc_id, docs.text)), 400
        )
    ]
    assert (
        docs[["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]]
        .to_numpy()
        .tolist()
        == expected
    )


def test_a_repeated_passage_is_gone_from_the_kept_text_and_other_texts_stay(
    spark, frame, tmp_path
):
    # The texts are made up for the test. The two accented letters share their first byte, which goes with the passage.
    passage = " ".join(f"word{number}" for number in range(70))
    rows = [
        (1, f"A{passage}é"),
        (2, f"B{passage}è"),
        (3, "Nothing here repeats."),
        (4, None),
    ]
    frame("doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    found = (
        queries.repeated_substrings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("has_repeats", "kept_text")
    )
    assert found.collect() == [
        (True, "A\ufffd"),
        (True, "B\ufffd"),
        (False, "Nothing here repeats."),
        (False, ""),
    ]


def test_fingerprints_are_shown_in_hexadecimal_and_copies_share_a_group(with_documents):
    docs = with_documents(queries.simhash_groups)
    assert docs.fingerprint.tolist() == [
        f"{reference_fingerprint(text) % 2**64:016x}" for text in docs.text
    ]
    assert (docs.groupby("text").component_id.nunique() == 1).all() and (
        docs.component_id <= docs.doc_id
    ).all()
