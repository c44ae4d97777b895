"""Word-level language identification for text that may be code-switched.

A linear-chain conditional random field (CRF) labels each word from its affixes, its character n-grams and a lexicon,
with learnt transitions between adjacent words. Labels are only available per document, so the CRF is trained on
synthetic code-switched sequences built from a bounded sample of documents. Prediction labels every word of every text
without a shuffle. Each text is one sequence, or one per chunk of 262,144 characters, which bounds task memory.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from larder.llm.arrays import (
    TextChunks,
    RollingHash,
    all_characters,
    iter_strings,
    code_points,
    chunk_texts,
    start_offsets,
    true_runs,
)
from larder.llm.crf import forward_backward
from larder.llm.training_sample import bounded_sample

UNDETERMINED = "und"
MAX_FIT_ROWS = 4000
MAX_FIT_BYTES = 6 * 2**20
MAX_LANGUAGES = 256

_HASH_BITS = 18
_AFFIX_LENGTHS = (2, 3, 4)
_BOUNDARY = ord(" ")

# Fibonacci hashing: 2^32 divided by the golden ratio, which spreads small values over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A lexicon entry marks a word as unknown or shared between languages, or else encodes its dominant language.
_UNKNOWN, _SHARED, _FIRST_OWNER = range(3)
_MIN_LEXICON_COUNT = 5
_MIN_DOMINANT_SHARE = 0.9

_CHAINS_PER_STEP = 64
_RUNS_PER_CHAIN = 3
_MAX_RUN_WORDS = 20
_LEARNING_RATE = 0.1

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class _Words(NamedTuple):
    """Tokenised text: lower-case code points, with boundaries between words and at both ends, and word offsets."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, letters: np.ndarray) -> "_Words":
        return cls(letters, *true_runs(letters != _BOUNDARY))


def _letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to lower case and all other characters to the word boundary."""
    letters = np.flatnonzero(np.strings.isalpha(all_characters()))
    table = np.full(len(all_characters()), _BOUNDARY, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _hash_to_indices(hashes: np.ndarray, template: int = 0) -> np.ndarray:
    """Map hashes to feature indices, using a different multiplier for each feature template."""
    return (hashes * np.uint64(2 * template + 1) >> (64 - _HASH_BITS)).astype(np.intp)


def _extract_features(
    words: _Words, lexicon: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return feature indices per character (1- to 3-grams) and per word (whole word, lexicon entry, affixes)."""
    letters, starts, ends = words
    is_letter = letters[1:-1] != _BOUNDARY
    char_features, ngram_hashes = [], np.uint32(0)
    for neighbours in (letters[1:-1], letters[:-2], letters[2:]):
        ngram_hashes = (ngram_hashes + neighbours) * _HASH_MULTIPLIER
        char_features.append(
            (ngram_hashes[is_letter] >> (32 - _HASH_BITS)).astype(np.intp)
        )

    hashes = RollingHash(letters)
    word_ids = _hash_to_indices(hashes.between(starts, ends))
    word_features = [word_ids, 2**_HASH_BITS + lexicon[word_ids].astype(np.intp)]
    for length in _AFFIX_LENGTHS:
        word_features.append(
            _hash_to_indices(
                hashes.between(starts, np.minimum(starts + length, ends)), 2 * length
            )
        )
        word_features.append(
            _hash_to_indices(
                hashes.between(np.maximum(ends - length, starts), ends), 2 * length + 1
            )
        )
    return char_features, word_features


def _word_scores(
    weights: np.ndarray, words: _Words, char_features: list, word_features: list
) -> np.ndarray:
    offsets = start_offsets(words.ends - words.starts)
    return np.array(
        [
            np.add.reduceat(sum(map(row.take, char_features)), offsets)
            + sum(map(row.take, word_features))
            for row in weights
        ]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF for language identification. Uses about 1 MB per language, plus 5 MB."""

    languages: tuple[str, ...]
    letter_table: np.ndarray
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the text's primary ``lang``, its ``score`` and the ``spans`` of each language.

        The primary language has the highest expected word count, and the score is its share of all words; ties
        are broken alphabetically. A span covers consecutive words in one language, as zero-based code point
        offsets with an exclusive end. A text that is null or has no letters gets ``und``,
        score 0 and no spans, as does every text if the model has no languages.
        """

        @arrow_udf(_RESULT_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            expected_counts = np.zeros((len(texts), len(self.languages)))
            spans = [[] for _ in range(len(texts))]
            for chunks in chunk_texts(iter_strings(texts)) if self.languages else ():
                self._label_words(chunks, expected_counts, spans)
            return pa.array(
                map(self._verdict, expected_counts.tolist(), spans), _RESULT_TYPE
            )

        return identify_language(text)

    def _verdict(self, expected_counts: list[float], spans: list[tuple]) -> tuple:
        if not spans:
            return UNDETERMINED, 0.0, spans
        max_count = max(expected_counts)
        return (
            self.languages[expected_counts.index(max_count)],
            round(max_count / sum(expected_counts), 5),
            spans,
        )

    def _label_words(
        self, chunks: TextChunks, expected_counts: np.ndarray, spans: list[list[tuple]]
    ) -> None:
        """Label the words in ``chunks`` and update each row's per-language expected word counts and spans in place."""
        codes, chunk_starts = chunks.joined(" ")
        words = _Words.of(self.letter_table.take(codes))
        if not len(words.starts):
            return
        n_words = np.diff(
            np.searchsorted(words.starts, chunk_starts), append=len(words.starts)
        )
        chunk_ids = np.repeat(np.arange(len(n_words)), n_words)
        scores = _word_scores(
            self.weights, words, *_extract_features(words, self.lexicon)
        )
        marginals, _ = forward_backward(scores, n_words, self.transitions)
        np.add.at(
            expected_counts,
            chunks.rows,
            np.transpose(
                [np.bincount(chunk_ids, row, len(n_words)) for row in marginals]
            ),
        )

        labels = marginals.argmax(axis=0)
        first_words = np.flatnonzero(
            (np.diff(chunk_ids, prepend=-1) != 0) | (np.diff(labels, prepend=0) != 0)
        )
        last_words = np.append(first_words[1:], len(labels)) - 1
        shift = (chunks.offsets - chunk_starts)[chunk_ids[first_words]]
        span_columns = (
            chunks.rows[chunk_ids[first_words]],
            words.starts[first_words] + shift,
            words.ends[last_words] + shift,
            labels[first_words],
        )
        for row, start, end, label in zip(
            *(column.tolist() for column in span_columns)
        ):
            if spans[row] and spans[row][-1][2] == self.languages[label]:
                start = spans[row].pop()[0]
            spans[row].append((start, end, self.languages[label]))


def _build_lexicon(corpora: Sequence[_Words]) -> np.ndarray:
    total_counts, total_freqs, max_freqs, dominant_languages = np.zeros(
        (4, 2**_HASH_BITS)
    )
    for label, (letters, starts, ends) in enumerate(corpora):
        counts = np.bincount(
            _hash_to_indices(RollingHash(letters).between(starts, ends)),
            minlength=2**_HASH_BITS,
        )
        freqs = counts / len(starts)
        dominant_languages[freqs > max_freqs] = _FIRST_OWNER + label
        total_counts = total_counts + counts
        total_freqs = total_freqs + freqs
        max_freqs = np.maximum(max_freqs, freqs)
    entries = np.where(
        max_freqs >= _MIN_DOMINANT_SHARE * total_freqs, dominant_languages, _SHARED
    )
    return np.where(total_counts >= _MIN_LEXICON_COUNT, entries, _UNKNOWN).astype(
        np.uint16
    )


def _sample_code_switched_chains(
    corpora: Sequence[_Words], rng: np.random.Generator
) -> tuple[_Words, np.ndarray, np.ndarray]:
    """Concatenate runs of words in random languages into sequences. Return the words, labels and sequence lengths."""
    labels = rng.integers(len(corpora), size=_CHAINS_PER_STEP * _RUNS_PER_CHAIN)
    corpus_sizes = np.array([len(corpus.starts) for corpus in corpora])[labels]
    run_starts = rng.integers(corpus_sizes)
    lengths = np.minimum(
        rng.integers(1, _MAX_RUN_WORDS + 1, len(labels)), corpus_sizes - run_starts
    )
    runs = [
        corpora[label].letters[
            corpora[label].starts[start]
            - 1 : corpora[label].ends[start + length - 1]
            + 1
        ]
        for label, start, length in zip(labels, run_starts, lengths)
    ]
    return (
        _Words.of(np.concatenate(runs)),
        np.repeat(labels, lengths),
        lengths.reshape(-1, _RUNS_PER_CHAIN).sum(1),
    )


def _train(
    model: LanguageModel,
    corpora: Sequence[_Words],
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with AdaGrad, maximising the conditional likelihood of synthetic sequences."""
    weight_sum_squares = np.ones_like(model.weights)
    transition_sum_squares = np.ones_like(model.transitions)
    for _ in range(n_steps):
        words, labels, sequence_lengths = _sample_code_switched_chains(corpora, rng)
        char_features, word_features = _extract_features(words, model.lexicon)
        scores = _word_scores(model.weights, words, char_features, word_features)
        d_scores, d_transitions = forward_backward(
            scores, sequence_lengths, model.transitions
        )

        # The gradient is the expected counts minus the observed counts.
        positions = np.arange(len(labels))
        successors = np.delete(positions, start_offsets(sequence_lengths))
        d_scores[labels, positions] -= 1
        np.subtract.at(d_transitions, (labels[successors - 1], labels[successors]), 1)

        char_to_word = np.repeat(positions, words.ends - words.starts)
        feature_to_word = np.concatenate(
            [char_to_word] * len(char_features) + [positions] * len(word_features)
        )
        feature_ids, inverse = np.unique(
            np.concatenate(char_features + word_features), return_inverse=True
        )
        d_weights = np.array(
            [np.bincount(inverse, row[feature_to_word]) for row in d_scores]
        )
        weight_sum_squares[:, feature_ids] += d_weights**2
        model.weights[:, feature_ids] -= (
            _LEARNING_RATE * d_weights / np.sqrt(weight_sum_squares[:, feature_ids])
        )
        transition_sum_squares += d_transitions**2
        model.transitions[:] -= (
            _LEARNING_RATE * d_transitions / np.sqrt(transition_sum_squares)
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_rows: int = MAX_FIT_ROWS,
    max_bytes: int = MAX_FIT_BYTES,
    max_languages: int = MAX_LANGUAGES,
    steps_per_language: int = 60,
    seed: int = 42,
) -> LanguageModel:
    """Fit a language identifier on the ``text`` column for up to ``max_languages`` languages in ``label_col``.

    Training uses a deduplicated sample of at most ``max_rows`` whole texts, totalling at most ``max_bytes``.
    Rows with no label or no letters do not contribute, and all other columns are ignored. An empty DataFrame
    produces a model with no languages.
    """
    labelled = docs.select(col(label_col).alias("label"), "text")
    texts_by_lang = defaultdict(list)
    for example in bounded_sample(labelled, max_rows, max_bytes, seed, max_languages):
        texts_by_lang[example.label].append(example.text)
    letter_table = _letter_table()
    corpora = {
        lang: _Words.of(letter_table[code_points(" ".join(["", *texts, ""]))])
        for lang, texts in texts_by_lang.items()
    }
    corpora = {lang: words for lang, words in corpora.items() if len(words.starts)}

    model = LanguageModel(
        languages=tuple(corpora),
        letter_table=letter_table,
        lexicon=_build_lexicon(list(corpora.values())),
        weights=np.zeros(
            (len(corpora), 2**_HASH_BITS + _FIRST_OWNER + len(corpora)), np.float32
        ),
        transitions=np.zeros((len(corpora), len(corpora)), np.float32),
    )
    _train(
        model,
        list(corpora.values()),
        steps_per_language * len(corpora),
        np.random.default_rng(seed),
    )
    return model
