"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    sha2,
    size,
    transform,
    when,
)

from larder.llm.decontamination import with_benchmark_items
from larder.llm.language import fit_language_model
from larder.llm.mixing import MixConfig, Source, plan_mix
from larder.llm.quality import MIN_SCORE, fit_quality_model
from larder.llm.sharding import shuffle_into_shards
from larder.llm.simhash import near_duplicate_groups
from larder.llm.substring_dedup import remove_repeated_substrings
from larder.llm.tables import read_corpus_table
from larder.llm.top_k import exact_top_k
from larder.llm.url_filter import UrlRule, with_url_classification


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 3, 1, 2 to the sources in round-robin order."""
    return dict(zip(sources, cycle((3, 1, 2))))


STANDARD_MIX = MixConfig(rotating_weights, share=1.5, max_epochs=2)
N_SHARDS = 16
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _is_held_out() -> Column:
    """Flag a deterministic 25% of the documents as held out from classifier training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and how many."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = size("item_ids")
    return with_benchmark_items(docs, benchmark).select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language and language switch count. Training excludes held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~_is_held_out()))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        greatest(size("found.spans") - 1, lit(0)).alias("n_switches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for every 50th one, with values quantized to 1/256 steps."""

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(value.cast("double") * 256))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return exact_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text after the shuffle.

    The balancing strategy (``law``) is 'rows': shard row counts differ by at most one. These shards cannot grow
    in place, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    text = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(docs, N_SHARDS, is_stored=True).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or predicted probability."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_classification(pages, URL_RULES).select("page_id", "judgement.*")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal statistics and remaining text.

    The digest covers the raw bytes. In ``kept_text``, a partially removed character appears as U+FFFD.
    """
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeats"),
        make_valid_utf8(col("kept").cast("string")).alias("kept_text"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
