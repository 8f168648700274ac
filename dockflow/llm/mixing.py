"""Mix sources to target weights by Sainte-Laguë apportionment, using built-in Spark functions.

The mix consists of blocks with a fixed word count. The highest-quotient method allocates each source a whole number of
blocks per shard. To select the blocks, each source's documents are concatenated in seeded random order, once per epoch,
and the shards take consecutive ranges of that stream according to their quotas. Blocks are counted but never
enumerated, so the cost scales with the number of documents rather than the number of words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.columns import row_key, unique_column_name
from dockflow.llm.prefix_sums import hash_section, with_exclusive_prefix_sum
from dockflow.runtime import broadcast_if_small, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Below this many blocks, rounding could miss a target by over 0.5%, so the remainder is allocated in words.
_SMALL_BLOCK_COUNT = 100


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``documents``: doc_id, source, size, source_size and the source's target, with sizes in words. Because doc_id may
    not be unique, each row also has a ``row_no`` and a ``digest`` of its text and source.
    ``quotas``: shard, source, first_block, blocks, block_words and the resulting word count, ``words``.
    ``pieces``: each row's word ranges by shard, as shard, row_no, doc_id, epoch, first_word and words.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column: the number of words sampled from each row across all epochs."""
        sampled_words = self.pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
        return self.documents.join(sampled_words, "row_no", "left").fillna(0, ["taken"])


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 24,
    block_words: int = 32,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is ``share`` times the total word count of ``docs`` (doc_id, text, source).

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list assigned cyclically to the
    sources in code point order, nulls last. Each document is sampled at most ``max_epochs`` times; a source's shortfall
    is redistributed to the others by weight. Every block has ``block_words`` words regardless of source. Only sources
    too small for whole blocks have their remainder adjusted at word level.

    Null is treated as its own source. Null and blank texts have size 0 and are never sampled; a long text can span
    shards. Every row counts as a document, even if it is a duplicate or has a null doc_id. Ties between quotients go to
    the earlier source. Empty input yields an empty mix. The result is deterministic except for ``row_no``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or min(max_epochs, shards, block_words) < 1
    ):
        raise ValueError(
            "weights and share must not be negative; max_epochs, shards and block_words must be positive"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_stats = docs.select(
        "doc_id", "source", word_count.alias("size"), _content_digest().alias("digest")
    )
    # Materialize the generated row IDs so that all downstream reads see the same values.
    doc_sizes = materialize(
        doc_stats.withColumn("row_no", F.monotonically_increasing_id())
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_epochs)
    )
    target_lookup = broadcast_if_small(targets.withColumnRenamed("source", "name"))
    documents = doc_sizes.join(target_lookup, F.col("source").eqNullSafe(F.col("name")))
    quotas = _apportion_blocks(targets, shards, block_words)
    return MixPlan(
        documents.select(
            "doc_id", "source", "size", "source_size", "target", "row_no", "digest"
        ),
        quotas.select(
            "shard", "source", "first_block", "blocks", "block_words", "words"
        ),
        _select_blocks(documents, quotas, shards, max_epochs, seed),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` as many times as the plan samples it, preserving its doc_id.

    Texts are never truncated: the document in which a source's last block ends is included if at least half is sampled.
    """
    num_copies = F.round(F.try_divide("taken", "size")).cast("int")
    key = unique_column_name(docs, "row")
    sampled_keys = plan.taken().select(
        F.explode(F.array_repeat(row_key(F.col("digest")), num_copies)).alias(key)
    )
    return (
        docs.withColumn(key, row_key(_content_digest()))
        .dropDuplicates([key])
        .join(sampled_keys, key)
        .drop(key)
    )


def _content_digest() -> Column:
    return F.xxhash64("text", "source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling, returning one row per source.

    Sources are exhausted in order of capacity / weight. Treating each prefix of that order as exhausted gives a
    candidate level (words per unit of weight) for the remaining sources. The highest candidate is the correct level.
    """
    all_sources = Window.partitionBy()
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    exhaustion_order = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source_no"
    )
    exhausted_words = F.coalesce(
        F.sum(capacity).over(
            exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    exhausted_weight = F.coalesce(
        F.sum(weight).over(exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    word_budget = F.sum("source_size").over(all_sources) * share
    level = F.try_divide(
        word_budget - exhausted_words,
        F.sum(weight).over(all_sources) - exhausted_weight,
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", _source_weight(weights))
        .withColumn("level", F.when(weight > 0, level).otherwise(0.0))
        .withColumn(
            "target",
            F.least(capacity.cast("double"), weight * F.max("level").over(all_sources)),
        )
        .select("source", "source_no", "source_size", "target")
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _apportion_blocks(targets: DataFrame, shards: int, block_words: int) -> DataFrame:
    """Allocate blocks by highest quotient target / (2k + 1), where k is the number of blocks a source already has.

    Allocation is cumulative, and each shard's quota is the increase over the previous shard. The method is house
    monotone (a larger total never reduces an allocation), so quotas are non-negative and rounding errors do not
    accumulate. Its deviation from exact proportionality is bounded, so only quotients near the cutoff are ranked.
    """
    targets = targets.filter(F.col("target") > 0)
    num_sources, total_words = targets.agg(
        F.count("*"), F.ifnull(F.sum("target"), F.lit(1.0))
    ).first()
    blocks_per_shard, remainder = divmod(round(total_words / block_words), shards)
    shards_filled = F.col("shard").cast("long") + 1
    cum_blocks = shards_filled * blocks_per_shard + F.least(
        shards_filled, F.lit(remainder)
    )
    fraction = F.col("target") / total_words
    by_shard = Window.partitionBy("shard")
    quotient = F.col("target") / (2 * F.col("held") + 1)
    remaining_blocks = cum_blocks - F.sum(
        F.when(F.col("held") == F.col("sure"), F.col("sure"))
    ).over(by_shard)
    by_source = Window.partitionBy("source_no").orderBy("shard")
    aligned_end = F.col("end_block") * block_words
    target_words = F.round("target").cast("long")
    exact_end = F.when(shards_filled == shards, target_words).otherwise(
        F.least(aligned_end, target_words)
    )
    return (
        targets.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn(
            "sure",
            F.greatest(
                F.floor(fraction * (cum_blocks - num_sources / 2)) - 1, F.lit(0)
            ),
        )
        .withColumn(
            "held",
            F.explode(
                F.sequence(
                    "sure", F.ceil(fraction * (cum_blocks + num_sources / 2)) + 1
                )
            ),
        )
        .withColumn(
            "won",
            F.row_number().over(by_shard.orderBy(quotient.desc(), "source_no"))
            <= remaining_blocks,
        )
        .groupBy("shard", "source", "source_no", "target")
        .agg((F.min("sure") + F.count_if("won")).alias("end_block"))
        .withColumn(
            "run_end",
            F.when(
                target_words < _SMALL_BLOCK_COUNT * block_words, exact_end
            ).otherwise(aligned_end),
        )
        .withColumn("first_block", F.lag("end_block", default=0).over(by_source))
        .withColumn(
            "words", F.col("run_end") - F.lag("run_end", default=0).over(by_source)
        )
        .withColumns(
            {
                "blocks": F.col("end_block") - F.col("first_block"),
                "block_words": F.lit(block_words),
            }
        )
    )


def _select_blocks(
    documents: DataFrame, quotas: DataFrame, shards: int, max_epochs: int, seed: int
) -> DataFrame:
    """Intersect each document's word range in its source's seeded stream with the ranges allocated to shards.

    Both sides are split into bins about as wide as one shard's range. This turns the range join into an equi-join and
    spreads a large source across multiple join keys.
    """

    def bin_index(word_offset: Column) -> Column:
        return F.call_function("div", word_offset, F.ceil(F.col("target") / shards))

    sort_key = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("digest"))
    )
    doc_offsets = with_exclusive_prefix_sum(
        documents.filter((F.col("size") > 0) & (F.col("target") > 0)),
        "offset",
        F.col("size"),
        by=["source_no"],
        section=hash_section(documents.sparkSession, sort_key),
        order=[sort_key, "doc_id", "digest", "row_no"],
    )
    doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
    doc_end = doc_start + F.col("size")
    doc_ranges = doc_offsets.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    ).withColumn(
        "cell", F.explode(F.sequence(bin_index(doc_start), bin_index(doc_end - 1)))
    )
    run_start = F.col("run_end") - F.col("words")
    run_end = F.col("run_end")
    shard_ranges = quotas.filter("words > 0").withColumn(
        "cell", F.explode(F.sequence(bin_index(run_start), bin_index(run_end - 1)))
    )
    overlap_start = F.greatest(doc_start, run_start)
    overlap_end = F.least(doc_end, run_end)
    return (
        doc_ranges.join(shard_ranges.drop("source", "target"), ["source_no", "cell"])
        .filter(
            (overlap_start < overlap_end) & (F.col("cell") == bin_index(overlap_start))
        )
        .withColumns(
            {
                "first_word": overlap_start - doc_start,
                "words": overlap_end - overlap_start,
            }
        )
        .select("shard", "row_no", "doc_id", "epoch", "first_word", "words")
    )
