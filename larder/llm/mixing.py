"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004).

A source's target is a number of epochs. Every document is included once per full epoch, and the fractional
remainder is its inclusion probability for one extra copy. The *flight phase* randomly updates these probabilities,
preserving their expectations and the source's word and document totals, until nearly all are 0 or 1. The
*landing phase* rounds the rest. Documents are processed in blocks of bounded size, and undecided ones are regrouped
into fewer blocks each round, so a large source is never shuffled into a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_count,
    xxhash64,
)

from larder.llm.membership import with_membership
from larder.operators.naming import unique_column_name
from larder.runtime.scratch import materialize_parquet
from larder.runtime.skew import with_row_discriminator
from larder.runtime.small_data import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)

Source = str | None

_RATES_SCHEMA = "source_number int, name string, source_size long, source_docs long, target double, epochs int, chance double"
_LANDING_DOCS = 16
_ROUNDING_TOLERANCE = 1e-9

# The landing phase penalises an error of this fraction of its documents' words the same as an error of one document.
_WORD_TOLERANCE = 0.001


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps each source to its weight, or is a function that builds this mapping from the sources found
    (sorted by code point, nulls last). ``share`` is the mix size relative to the corpus, and ``max_epochs`` caps the
    copies per document. Targets are computed in the application, so exceeding ``max_sources`` raises an error.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 42
    block_docs: int = 2048
    max_sources: int = 100_000

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1 or self.block_docs < 2 * _LANDING_DOCS:
            raise ValueError(
                f"Expected share >= 0, max_epochs >= 1 and block_docs >= {2 * _LANDING_DOCS}."
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Allocate the word budget by weight across sources of the given sizes. Sources without a weight get zero.

        Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.
        """
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights(sources) if callable(self.weights) else self.weights
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source)
        }
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("Weights must not be negative.")
        targets = dict.fromkeys(sources, Fraction(0))
        words_left = Fraction(str(self.share)) * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                words_left * weights[source] / weight_left,
                Fraction(self.max_epochs * sizes[source]),
            )
            words_left -= targets[source]
            weight_left -= weights[source]
        return targets


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Move all but ``max_undecided`` (at least 2) probabilities to 0 or 1, preserving their sum and size-weighted sum.

    Every triple of documents has a direction that preserves both sums. Each iteration moves many triples by the
    largest feasible step, choosing forwards or backwards at random so that every expectation is unchanged.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > max_undecided:
        n_triples = min(len(undecided) // 3, len(undecided) - max_undecided)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(3, n_triples)
        directions = np.cross(np.ones(3), sizes[triples], axis=0)
        directions[:, ~directions.any(axis=0)] = [[1], [-1], [0]]
        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(directions > 0, 1 - current, current) / np.abs(directions)
            ).min(axis=0)
            max_backward = (
                np.where(directions > 0, current, 1 - current) / np.abs(directions)
            ).min(axis=0)
        steps = np.where(
            rng.random(n_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + steps * directions
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the few remaining probabilities by sampling from all roundings, weighted by likelihood and balance."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    fractions = probs[undecided]
    word_counts = sizes[undecided]
    roundings = (
        np.arange(2 ** len(fractions))[:, None] >> np.arange(len(fractions)) & 1
    ).astype(float)
    word_errors = (
        (roundings - fractions)
        @ word_counts
        / (1 + _WORD_TOLERANCE * word_counts.sum())
    )
    logits = (
        roundings @ np.log(fractions / (1 - fractions))
        - word_errors**2
        - (roundings - fractions).sum(axis=1) ** 2
    )
    probs = probs.copy()
    probs[undecided] = roundings[np.argmax(logits + rng.gumbel(size=len(logits)))]
    return probs


def _draw_balanced_sample(
    units: DataFrame, max_source_docs: int, block_docs: int
) -> DataFrame:
    """Return all sampling units with each inclusion probability (``chance``) resolved to 0 or 1."""

    def run_sampling_round(
        undecided: DataFrame, docs_per_block: int, is_last_round: bool
    ) -> DataFrame:
        def sample_block(block: pa.Table) -> pa.Table:
            block = block.drop_columns("block").sort_by("ticket")
            rng = np.random.default_rng(
                [block["ticket"][0].as_py() % 2**64, docs_per_block]
            )
            sizes = block["size"].to_numpy().astype(float)
            probs = run_flight_phase(
                block["chance"].to_numpy(), sizes, _LANDING_DOCS, rng
            )
            probs = run_landing_phase(probs, sizes, rng) if is_last_round else probs
            return block.set_column(
                block.schema.get_field_index("chance"), "chance", pa.array(probs)
            )

        bucketed = undecided.withColumn(
            "block", pmod("ticket", ceil(col("source_docs") / docs_per_block))
        )
        return bucketed.groupBy("source_number", "block").applyInArrow(
            sample_block, units.schema.toNullable()
        )

    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided, docs_per_block = [], block_docs
    while docs_per_block < max_source_docs:
        decided.append(units.where(~is_undecided))
        units = materialize_parquet(
            run_sampling_round(units.where(is_undecided), docs_per_block, False),
            "flight",
        )
        docs_per_block *= block_docs // _LANDING_DOCS
    decided += [
        units.where(~is_undecided),
        run_sampling_round(units.where(is_undecided), docs_per_block, True),
    ]
    return reduce(DataFrame.union, decided)


def _draw(
    tagged: DataFrame, tag_col: str, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sources with their full ``epochs``, and the documents with an ``is_drawn`` flag for an extra copy."""
    doc_sizes = tagged.select(
        "doc_id", col(tag_col).alias("tag"), "source", word_count("text").alias("size")
    )
    doc_sizes = materialize_parquet(doc_sizes, "sizes")
    totals = collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size"), count("*")),
        config.max_sources,
        "sources",
    )
    targets = config.targets({source: size for source, size, _ in totals})

    rates = []
    for source_number, (source, size, n_docs) in enumerate(totals):
        epochs, fraction = divmod(targets[source] / max(size, 1), 1)
        rates.append(
            (
                source_number,
                source,
                size,
                n_docs,
                float(targets[source]),
                epochs,
                float(fraction),
            )
        )
    sources = broadcast_if_small(
        create_local_dataframe(tagged.sparkSession, rates, _RATES_SCHEMA), len(rates)
    )

    row_hash = xxhash64(lit(config.seed), "doc_id", "tag").alias("ticket")
    units = doc_sizes.join(sources, col("source").eqNullSafe(col("name")))
    units = units.select(
        "doc_id", "tag", "size", "source_number", "source_docs", "chance", row_hash
    )
    balanced = _draw_balanced_sample(
        units, max((n_docs for _, _, n_docs in totals), default=0), config.block_docs
    )
    draws = balanced.select(
        "doc_id", "tag", "size", "source_number", (col("chance") == 1).alias("is_drawn")
    )
    return sources, draws


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the per-row sampling plan: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes and targets are word counts of ``text``, and documents are never split. Null is treated as its own source.
    Null or empty text has size 0, and a source with no words is not sampled. Rows with a null or duplicate id
    are separate documents, and all other columns are ignored. The plan is deterministic for the given rows and seed,
    regardless of partitioning or row order.
    """
    projected = docs.select("doc_id", "source", "text")
    sources, draws = _draw(
        with_row_discriminator(projected, "doc_id", ["source", "text"], "tag"),
        "tag",
        config,
    )
    copies = col("epochs") + col("is_drawn").cast("int")
    return draws.join(sources, "source_number").select(
        "doc_id",
        col("name").alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by emitting each row, with all its columns, as many times as ``plan_mix`` specifies."""
    tag_col, is_drawn_col, name_col, epochs_col = (
        unique_column_name(docs, stem) for stem in ("tag", "is_drawn", "name", "epochs")
    )
    tagged = with_row_discriminator(docs, "doc_id", ["source", "text"], tag_col)
    sources, draws = _draw(tagged, tag_col, config)
    return (
        with_membership(tagged, tag_col, draws.where("is_drawn"), is_drawn_col)
        .join(
            sources.select("name", "epochs").toDF(name_col, epochs_col),
            col("source").eqNullSafe(col(name_col)),
        )
        .withColumn(
            epochs_col,
            explode(
                array_repeat(
                    epochs_col, col(epochs_col) + col(is_drawn_col).cast("int")
                )
            ),
        )
        .drop(tag_col, is_drawn_col, name_col, epochs_col)
    )
