"""Look up a batch's keys in a much larger table without shuffling that table.

A daily batch's keys soon exceed Spark's broadcast threshold, and a plain join then shuffles every stored
key. Instead, the batch is aggregated into a blocked Bloom filter of bounded size, which keeps all bits of a
key in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter
is therefore a two-column table that can be probed with an ordinary broadcast join.
"""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.operators.joins import lookup_join

# Maximum number of 64-bit words to broadcast, regardless of batch size. Ten million keys give a
# false positive rate of about 1%. More keys raise that rate but never cause false negatives.
DEFAULT_FILTER_WORDS = 1 << 21
BITS_PER_KEY = 4
# A filter of this size is always cheap, so small batches get a lower false positive rate.
MIN_FILTER_WORDS = 1 << 16
KEYS_PER_WORD = 4


def get_filter_word_count(key_count: int) -> int:
    """Return the filter size in words for ``key_count`` keys. An oversized filter would broadcast one word per key."""
    return min(
        max(1 << (key_count // KEYS_PER_WORD).bit_length(), MIN_FILTER_WORDS),
        DEFAULT_FILTER_WORDS,
    )


@cache
def _word_and_bits(keys: tuple[str, ...], words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the upper half of its hash) and bitmask (from 6-bit slices of the lower half)."""
    key_hash = F.xxhash64(*keys)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return F.shiftrightunsigned(key_hash, 32) % words, reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def bloom_filter_by_keys(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    words: int = DEFAULT_FILTER_WORDS,
) -> DataFrame:
    """Return all ``existing`` rows whose key is in ``batch``, plus possible false positives. Matching is null-safe."""
    word_index, bitmask = _word_and_bits(tuple(keys), words)
    # Cast to the existing key types, because equal numbers of different widths hash differently.
    batch_keys = batch.select(
        *[F.col(key).try_cast(existing.schema[key].dataType).alias(key) for key in keys]
    )
    bloom_filter = batch_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return existing.join(F.broadcast(bloom_filter), might_contain, "semi")


def semi_join_by_keys(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    words: int = DEFAULT_FILTER_WORDS,
) -> DataFrame:
    """Return exactly the ``existing`` rows whose key is in ``batch``. Matching is null-safe. Reads ``batch`` twice."""
    # Force a sort-merge join: Spark estimates from file size, and keys compress so well that it would broadcast millions.
    batch_keys = batch.select(*keys).hint("merge")
    return lookup_join(
        bloom_filter_by_keys(existing, batch, keys, words),
        batch_keys,
        keys,
        "semi",
        match_nulls=True,
    )
