"""Carries whole documents through an operator while moving as few of them as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# The filter of `attach` has 2**26 bits, which are broadcast as at most 2**20 numbers.
FILTER_BITS = 26


def pack_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Put all columns into the struct `row`, where their names can clash with nothing, beside copies of `keys`."""
    return rows.select(*keys, struct("*").alias("row"))


def bloom_join(
    rows: DataFrame, notes: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join wide rows to a stored table that has notes on only some of them, as an inner or left join.

    A bit filter of the notes' keys tells the rows that surely have no note, and those are never
    shuffled. The more notes there are, the fewer rows it spares; the result is the same at any size.
    """
    slot = shiftrightunsigned(xxhash64(col(key).cast("long")), 64 - FILTER_BITS)
    word = shiftright(slot, 6)
    bit = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
    words = notes.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    probed = rows.join(broadcast(words), word == col("_word"), "left")
    may_have_note = isnotnull(key) & (coalesce("_bits", lit(0)).bitwiseAND(bit) != 0)

    # Without the hint, wide rows that compress well could be taken for a small table and broadcast.
    joined = (
        probed.filter(may_have_note)
        .drop("_word", "_bits")
        .join(notes.hint("merge"), key, how)
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        probed.filter(~may_have_note).drop("_word", "_bits"), allowMissingColumns=True
    )
