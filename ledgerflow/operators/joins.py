"""Join strategies for skewed data.

A shuffle join sends all rows with the same key to one task. To avoid this, tables that pass a size
check are broadcast. For larger tables, a top-k sketch detects hot keys, which are then salted:
their rows are spread across all tasks and the matching rows are replicated to each.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerflow.session import broadcast_limit, get_shuffle_partitions
from ledgerflow.sources import filesystem

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 5_000

# The Bloom filter uses one 64-bit word per key up to SMALL_FILTER_WORDS (1 MB with word indexes).
# Because it is broadcast, it grows further only with the number of rows to filter, up to 64 MB.
SMALL_FILTER_WORDS = 1 << 16
MAX_FILTER_WORDS = 1 << 22
_SIFTED_ROWS_PER_WORD = 256

# The false positive rate is 1 in 9,000 at one key per word, and 1 in 30 at this limit.
_MAX_KEYS_PER_WORD = 8

# Sized to detect any key with 1% of the rows. Milder skew is left to adaptive query execution.
_MAX_HOT_KEYS = 128
_SKETCH_SIZE = 384
_SALTS_PER_TASK = 4

# Upper bound on Snappy's compression ratio.
_MAX_COMPRESSION = 22


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame fits within the broadcast limit.

    If the file sizes are inconclusive, scan the rows to estimate their total size.
    """
    limit = broadcast_limit(df.sparkSession)
    input_bytes = _get_input_size_bytes(df, up_to=limit)
    if input_bytes is None or input_bytes * _MAX_COMPRESSION <= limit:
        return input_bytes is not None
    varlen_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    lengths = [
        zeroifnull(octet_length(df[name].cast("string"))) for name in varlen_cols
    ]
    row_bytes = sum(lengths, lit(8 * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) to ``lookup``, which has one or a few rows per key.

    ``lookup`` must be file-backed and no larger than its input files, as their size determines the
    join strategy. Join key types must match on both sides. Hot key detection scans ``rows``; if it
    is expensive to compute, pass a materialized DataFrame with the same keys as ``keys_from``.
    """
    key = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, how)
    return skew_join(rows, lookup, key, how, keys_from)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join`` but without a broadcast hint, for a ``lookup`` of unknown size."""
    hot_hashes = _find_hot_key_hashes(rows if keys_from is None else keys_from, key)
    return _salted_join(rows, lookup, list(key), how, hot_hashes, [])


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either or both sides."""
    if is_broadcastable(right):
        return left.join(broadcast(right), list(key))
    hot_left = _find_hot_key_hashes(left, key)
    hot_right = [
        key_hash
        for key_hash in _find_hot_key_hashes(right, key)
        if key_hash not in hot_left
    ]
    # Force a sort-merge join, or Spark may broadcast based on file size even if the data has grown.
    return _salted_join(
        left, right.hint("merge"), list(key), "inner", hot_left, hot_right
    )


def bloom_filter_by_key(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Filter ``df`` to rows whose key is in ``keys_df``, allowing false positives.

    A bounded-size Bloom filter drops other rows during the scan, so the next shuffle scales with
    the size of ``keys_df``. Inputs that are cheap to shuffle are returned unfiltered. If there are
    too many keys for the filter, a key-only shuffle first narrows them to those present in ``df``.
    """
    if is_small_input(df):
        return df
    num_keys = max(keys_df.count(), 1)
    num_words = min(num_keys, MAX_FILTER_WORDS)
    if num_words > SMALL_FILTER_WORDS:
        num_words = min(
            num_words, max(df.count() // _SIFTED_ROWS_PER_WORD, SMALL_FILTER_WORDS)
        )
    if num_keys > num_words * _MAX_KEYS_PER_WORD:
        keys_df = _find_common_keys(df, keys_df, key)
    word_index = pmod(xxhash64(*key), lit(num_words))
    bit_hash = F.hash(*key)
    # Shifting a long uses only the low six bits of the shift distance.
    bits = [
        call_function("shiftleft", expr("1L"), shiftright(bit_hash, 6 * n))
        for n in range(4)
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi")


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files are too small to justify scan or shuffle optimizations."""
    return _get_input_size_bytes(df, up_to=broadcast_limit(df.sparkSession)) is not None


def _find_common_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return keys present on both sides. Unlike a join, this deduplicates before the shuffle."""
    tagged_keys = left.select(*key, lit(1).alias("_side")).union(
        right.select(*key, lit(2))
    )
    return (
        tagged_keys.groupBy(*key)
        .agg(bit_or("_side").alias("_sides"))
        .filter("_sides = 3")
    )


def _get_input_size_bytes(df: DataFrame, up_to: int) -> int | None:
    """Return the total input file size, or None if there are no files or it exceeds ``up_to``."""
    total = None
    for size in filesystem.iter_input_file_sizes(df):
        total = (total or 0) + size
        if total > up_to:
            return None
    return total


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    how: str,
    hot_left: list,
    hot_right: list,
) -> DataFrame:
    """Join after salting each side's hot keys and replicating the other side's matching rows."""
    if not hot_left and not hot_right:
        return left.join(right, key, how)
    num_salts = _get_num_salts(left)
    key_hash = xxhash64(*key)

    def add_salt(
        rows: DataFrame, to_salt: list[int], to_replicate: list[int]
    ) -> DataFrame:
        hashable_cols = [
            name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
        ]
        # Unlike a random salt, a hash is deterministic across task retries. Including the partition
        # ID spreads out even rows that are identical in every column.
        row_salt = pmod(F.hash(*hashable_cols, spark_partition_id()), lit(num_salts))
        salt = (
            when(key_hash.isin(to_salt), row_salt).otherwise(0) if to_salt else lit(0)
        )
        rows = rows.withColumn("_salt", salt)
        max_salt = when(key_hash.isin(to_replicate), num_salts - 1).otherwise(
            col("_salt")
        )
        return (
            rows.withColumn("_salt", explode(sequence("_salt", max_salt)))
            if to_replicate
            else rows
        )

    salted = add_salt(left, hot_left, hot_right), add_salt(right, hot_right, hot_left)
    return salted[0].join(salted[1], [*key, "_salt"], how).drop("_salt")


def _get_num_salts(rows: DataFrame) -> int:
    return _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)


def _find_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of keys that are frequent enough to cause task skew."""
    sketch_args = lit(_MAX_HOT_KEYS), lit(_SKETCH_SIZE)
    most_frequent = call_function("approx_top_k", xxhash64(*key), *sketch_args)
    top_keys, row_count = rows.agg(most_frequent, F.count("*")).first()
    threshold = max(MIN_HOT_ROWS, row_count / _get_num_salts(rows))
    return [key_hash for key_hash, count in top_keys if count >= threshold]
