"""Format conversations for training with a chat template and a loss mask over the assistant's texts.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. To prevent marker
injection, texts are escaped with a backslash between ``<`` and ``|``, which is removed during parsing.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.chat_layouts import STANDARD_LAYOUTS, Layout, with_canonical_turns
from larder.llm.spans import byte_slices, span_of
from larder.runtime.scratch import materialize_parquet
from larder.runtime.small_data import broadcast_if_small

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MAX_TURNS_PER_ROW = 1000

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 4096


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that is followed by zero or more backslashes and ``|``."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _render_turn(turn: Column) -> Column:
    return concat(
        lit(TURN_START),
        url_encode(turn["role"]),
        lit("\n"),
        escape(turn["text"]),
        lit(TURN_END),
    )


def render(turns: Column) -> Column:
    """Render the turns as a single string. Roles are percent-encoded, which leaves standard roles unchanged."""
    return array_join(transform(turns, _render_turn), "")


def _turn_end_offsets(turns: Column) -> Column:
    """Compute each rendered turn's end offset with a stride-doubling prefix sum (log n passes for n turns)."""

    def prefix_sum_step(partial_sums: Column, pass_index: Column) -> Column:
        stride = F.pow(2, pass_index).cast("int")
        return transform(
            partial_sums,
            lambda x, i: x + coalesce(get(partial_sums, i - stride), lit(0)),
        )

    pass_indices = sequence(lit(0), floor(log2(greatest(size(turns), lit(1)))))
    return aggregate(
        pass_indices,
        transform(turns, lambda turn: length(_render_turn(turn))),
        prefix_sum_step,
    )


def loss_spans(turns: Column) -> Column:
    """Locate each assistant text in the output of ``render``, as zero-based [``start``, ``end``) code point offsets."""

    def get_assistant_span(turn: Column, turn_end: Column) -> Column:
        text_end = turn_end - len(TURN_END)
        return when(
            turn["role"] == "assistant",
            span_of(text_end - length(escape(turn["text"])), text_end),
        )

    return array_compact(zip_with(turns, _turn_end_offsets(turns), get_assistant_span))


def parse_turns(formatted_text: Column) -> Column:
    """Parse the output of ``render`` back into turns."""
    roles, texts = (
        regexp_extract_all(formatted_text, lit(_TURN_PATTERN), group)
        for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def masked_text(formatted_text: Column, spans: Column) -> Column:
    """Extract and unescape the text in each loss mask span, and concatenate the results without a separator."""

    def decode_span(span_bytes: Column) -> Column:
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
        return unescape(decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32"))

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning the preceding text.
    byte_spans = transform(
        spans, lambda span: span_of(4 * span["start"], 4 * span["end"])
    )
    return array_join(
        transform(
            byte_slices(encode(formatted_text, "UTF-32"), byte_spans), decode_span
        ),
        "",
    )


def format_chats(
    df: DataFrame,
    record_col: str = "record",
    layouts: Mapping[str, Layout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Append the columns of ``with_canonical_turns``, the ``formatted`` text and its ``loss_spans``.

    Texts are never truncated, and turns with empty text are kept. Both columns are null for a record that matches
    no layout, and overwrite existing columns of the same names.
    """
    canonical_df = with_canonical_turns(df, record_col, layouts)
    return canonical_df.withColumns(
        {"formatted": render(col("turns")), "loss_spans": loss_spans(col("turns"))}
    )


def group_turns(df: DataFrame, max_turns: int = MAX_TURNS_PER_ROW) -> DataFrame:
    """Group per-turn (``conv_id``, ``turn``, ``role``, ``text``) rows into (``conv_id``, ``part``, ``turns``).

    Each conversation becomes one row with a null ``part``. Conversations longer than ``max_turns`` keep one row per
    turn instead, and their formatted texts can be concatenated in ``part`` order.

    Duplicate rows are kept as separate turns. Ties are broken by role and then text, and null turn numbers sort last.
    Null roles and texts become empty strings, and null ids form one conversation. All other columns are ignored.
    """
    turn = struct(*(coalesce(name, lit("")).alias(name) for name in ("role", "text")))
    sort_key = struct(
        col("turn").isNull().alias("is_last"),
        col("turn").alias("number"),
        turn.alias("turn"),
    )
    keyed_df = df.select("conv_id", sort_key.alias("part"))

    turn_counts_df = df.groupBy(col("conv_id").alias("long_id")).count()
    long_conv_ids_df = broadcast_if_small(
        materialize_parquet(
            turn_counts_df.where(col("count") > max_turns), "long-conversations"
        )
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    grouped_df = keyed_df.join(long_conv_ids_df, join_condition, "left_anti").groupBy(
        "conv_id"
    )
    grouped_df = grouped_df.agg(array_sort(collect_list("part"))["turn"].alias("turns"))
    ungrouped_df = keyed_df.join(
        long_conv_ids_df, join_condition, "left_semi"
    ).withColumn("turns", array("part.turn"))
    return ungrouped_df.unionByName(grouped_df, allowMissingColumns=True)


def audit_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted ``group_turns`` rows and compute digests per ``conv_id`` for reconciliation with the source.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` turns.
    ``loss_sha256`` and ``loss_chars`` cover the text selected by the loss mask. Multi-part conversations are hashed
    incrementally in order and never fully loaded into memory. Single-row conversations need no shuffle.
    """
    schema = StructType.fromDDL(
        f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def compute_digest(conv_id, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for part in parts:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            n_chars += part["n_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            compute_digest(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, arrow_type))

    text = coalesce("formatted", lit(""))
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    parsed_df = formatted_df.withColumn("turns", parse_turns(text)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        coalesce(masked_text(text, col("loss_spans")), lit("")).alias("loss"),
        length(text).alias("n_chars"),
    )
    single_row_digests_df = parsed_df.where(col("part").isNull()).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256),
        length("loss"),
        sha2("loss", 256),
        "n_chars",
    )
    multipart_df = (
        parsed_df.where(col("part").isNotNull())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return multipart_df.mapInArrow(digest_conversations, schema).union(
        single_row_digests_df
    )
