"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.prefix_sums import hash_section, with_exclusive_prefix_sum

# The paper's linear congruential generator (LCG): state * _LCG_MULTIPLIER + 1, modulo 2**64.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key needs about ln(num_shards) jumps. Even with 2**31 shards, fewer than one key in 10**50 exceeds this limit.
_MAX_JUMPS = 128


def jump_consistent_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a zero-based shard. When a shard is added, keys either stay or move to the new shard."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        next_shard = (state["landing"] + 1) * (2.0**31 / (F.shiftright(high, 1) + 1))
        return F.when(
            state["landing"] < num_shards,
            _build_state(high, low, state["landing"], next_shard),
        ).otherwise(state)

    def get_final_shard(state: Column) -> Column:
        return F.when(
            state["landing"] < num_shards, F.raise_error("a key is still jumping")
        ).otherwise(state["shard"])

    initial_state = _build_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(0), F.lit(0)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS))),
        initial_state,
        jump,
        get_final_shard,
    ).cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a stable key of any type. Null is treated as a regular key."""
    return jump_consistent_hash(F.xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, determined only by the key and shard count, and ``slot``, a contiguous zero-based index per shard.

    Slots are ordered by a hash of the key, which randomizes row order within each shard. All rows are preserved:
    duplicate keys, including nulls, get adjacent slots in the same shard. Existing ``shard`` and ``slot`` columns are
    overwritten. Empty input produces empty output.
    """
    sort_hash = F.xxhash64(F.lit("slot"), key)
    return with_exclusive_prefix_sum(
        df.withColumn("shard", shard_for_key(key, num_shards)),
        "slot",
        F.lit(1),
        by=["shard"],
        section=hash_section(df.sparkSession, sort_hash),
        order=[sort_hash, key],
    )


def _build_state(*values: Column) -> Column:
    names = ("high", "low", "shard", "landing")
    return F.struct(
        *(value.cast("long").alias(name) for value, name in zip(values, names))
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG one step using 32-bit halves, because ANSI mode raises on overflow.

    The multiplier's lower half is represented as a negative number to keep every product within 63 bits.
    """
    mult_high = (_LCG_MULTIPLIER >> 32) + 1
    mult_low = (_LCG_MULTIPLIER & _LOW_32_MASK) - 2**32
    product = low * mult_low + 1
    high_sum = (
        F.shiftright(product, 32)
        + (high * mult_low).bitwiseAND(_LOW_32_MASK)
        + (low * mult_high).bitwiseAND(_LOW_32_MASK)
    )
    return high_sum.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)
