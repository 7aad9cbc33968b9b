"""A Bloom filter built from DataFrame operations, to prefilter wide rows before they are shuffled for an exact join."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

# The filter is a table of 64-bit words. Exceeding its capacity only raises the false positive rate.
_KEYS_PER_WORD = 6
_MAX_WORDS = 2**22

_BITS_PER_KEY = 4


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` is in ``keys_df``, without shuffling it. The false positive rate is ~2%."""
    word_index = pmod(
        xxhash64(key), lit(min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS))
    )
    bits = [
        call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(n)))
        for n in range(_BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
