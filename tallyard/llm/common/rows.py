"""Pass input rows through an operator without column name collisions or unnecessary shuffles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.schema import quoted

PASSTHROUGH_COLUMN = "carried"

# The Bloom filter has at most this many (word index, bit mask) rows, regardless of the id count.
_BLOOM_FILTER_WORDS = 1 << 20


def pack_passthrough_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions, and add working columns."""
    passthrough = F.struct(*map(quoted, df.columns)).alias(PASSTHROUGH_COLUMN)
    return df.select(
        passthrough, *(value.alias(name) for name, value in working_columns.items())
    )


def unpack_passthrough_columns(
    df: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Restore the passthrough columns and append the results, replacing same-named columns."""
    field_names = df.schema[PASSTHROUGH_COLUMN].dataType.names
    columns = {
        name.lower(): F.col(PASSTHROUGH_COLUMN).getField(name).alias(name)
        for name in field_names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in result_columns.items()
    }
    return df.select(*columns.values())


def split_by_bloom_filter(
    df: DataFrame, key_col: str, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the single-column ``ids_df``.

    Uses a fixed-size Bloom filter on ``key_col``, so non-matches and their text skip the shuffle of
    the exact join that must follow. Very large id sets cause more false positives, but never false
    negatives. Null keys are always non-matches.
    """

    def get_bit_position(column: str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(F.col(column).cast("string"))
        return F.pmod(F.shiftright(key_hash, 6), _BLOOM_FILTER_WORDS), F.pmod(
            key_hash, 64
        ).cast("int")

    word_index, bit_index = get_bit_position(ids_df.columns[0])
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = F.broadcast(
        ids_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, bit_index = get_bit_position(key_col)
    is_set = (
        F.col(key_col).isNotNull()
        & (word_index == F.col("_word"))
        & (F.getbit("_bits", bit_index) == 1)
    )
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )
