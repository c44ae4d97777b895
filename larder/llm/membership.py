"""Join a boolean membership flag back to documents using compact bitmasks, to avoid shuffling their text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.types import IntegralType

from larder.operators.naming import unique_column_name
from larder.runtime.scratch import materialize_parquet
from larder.runtime.small_data import broadcast_if_small

# The low bits of an integer id give its position in a 64-bit mask.
_LOW_BITS = 6


def with_membership(
    docs: DataFrame, tag_col: str, members: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col``: whether (``doc_id``, ``tag_col``) matches a (``doc_id``, ``tag``) in ``members``.

    Integer ids are packed into bitmasks of 64 consecutive ids per row, so with dense ids 64 times as many documents
    fit under the broadcast threshold. Above the threshold, ``docs`` is shuffled. Id matching is null-safe, duplicate
    members count once, and all input rows are preserved.
    """
    member_block_col, member_tag_col, mask_col = (
        unique_column_name(docs, stem) for stem in ("own_block", "own_tag", "mask")
    )
    block, bit_index = col("doc_id"), lit(0)
    if isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
        block, bit_index = shiftright(block, _LOW_BITS), coalesce(
            pmod(block, 2**_LOW_BITS).cast("int"), bit_index
        )

    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    masks = materialize_parquet(
        members.groupBy(block, "tag")
        .agg(bitmask)
        .toDF(member_block_col, member_tag_col, mask_col),
        "members",
    )
    join_condition = block.eqNullSafe(col(member_block_col)) & (
        col(tag_col) == col(member_tag_col)
    )
    return (
        docs.join(broadcast_if_small(masks), join_condition, "left")
        .withColumn(output_col, getbit(mask_col, bit_index).eqNullSafe(1))
        .drop(member_block_col, member_tag_col, mask_col)
    )
