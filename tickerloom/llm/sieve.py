"""Prefilter rows with a Bloom filter to reduce the amount of text a join has to shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tickerloom.llm.columns import temp_column_name

# Maximum number of 64-bit words in the bitmap, which caps the broadcast size at about 100 MB.
_BITMAP_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches in ``keys_df`` on integer ``key``.

    The keys are hashed into a broadcast bitmap of bounded size, so ``df`` is not shuffled. Beyond
    tens of millions of keys the false positive rate keeps rising, which leaves more work for the
    exact join that must follow. Null is treated as a regular key.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()
    key_hash = xxhash64(col(key).cast("long"))
    word_idx = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_idx.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_idx == col(word_col)) & (bit_mask.bitwiseAND(col(bits_col)) != 0)
    bitmap_df = broadcast(bitmap_df)
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )
