"""Cluster similar items from hash buckets without enumerating all pairs in each bucket.

Items that share a bucket are candidate matches. Each is first compared only with its bucket's hub,
which takes n - 1 comparisons for n items and connects near-duplicates into one component. If a
bucket still spans several components, the items outside the largest one (counted in `strays`) are
compared with the rest. In large buckets they are first compared with a sample, so an item with many
matches is linked once rather than to each match. The result is identical to an all-pairs comparison
within each bucket, but only items with no match in the sample are compared exhaustively.

Comparisons are distributed as tiles: rows of `tile`, `probe`, `node` and `group`, where every probe
is compared with every non-probe row. Hot buckets are split across many tiles. A `mirrored` row's
pairs also occur with the roles swapped, so only one direction needs to be compared. Rows may also
list `earlier` buckets; a pair that shares one is compared in that bucket and can be skipped here.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    Materializer,
    bloom_prefilter,
    materialize_bloom_filter,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import union_by_name

# Maps materialized tiles to a two-column edge list: the groups of matching probe/non-probe rows.
PairVerifier = Callable[[DataFrame], DataFrame]

# Approximate maximum number of rows on each side of a tile (probe and non-probe).
TILE_SIDE = 512

# Initial sample size and growth factor. Only buckets larger than sample size * factor are sampled.
_FIRST_WITNESSES, _WITNESS_GROWTH = 8, 32

# Maximum `earlier` buckets per row. Pairs that share only older buckets are compared again.
_MAX_TRACKED_BUCKETS = 32

# Sample one in this many nodes. A bucket with several sampled nodes may be too large for one task.
_NODES_PER_SAMPLE = 128


def find_connected_components(
    entries: DataFrame, verify_pairs: PairVerifier, materialize: Materializer
) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its component.

    Roots have no output row. `entries` has `bucket` and `node` columns and is read twice, so it
    should be cheap to compute.
    """
    return connect_bucket_members(
        filter_shared_buckets(entries, materialize), verify_pairs, materialize
    )


def filter_shared_buckets(entries: DataFrame, materialize: Materializer) -> DataFrame:
    """Keep entries whose bucket has more than one member, and add the bucket `size`.

    Most buckets are singletons, and for most of those only the hash is shuffled.
    """
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return bloom_prefilter(entries, bucket_sizes, "bucket").join(bucket_sizes, "bucket")


def deduplicate_shared_buckets(
    shards: Sequence[DataFrame], materialize: Materializer
) -> DataFrame:
    """Keep entries in shared buckets, deduplicating buckets that have identical members.

    This is a variant of `filter_shared_buckets` for items with many keys. The `shards` must have no
    bucket in common, and are processed one at a time to reduce disk usage.
    """
    sample = union_by_name(shards).filter(
        pmod(xxhash64("node"), lit(_NODES_PER_SAMPLE)) == 0
    )
    hot_filter = materialize_bloom_filter(
        sample.groupBy("bucket").count().filter("count > 1"), "bucket", materialize
    )
    entries = union_by_name(
        [
            materialize(
                _filter_hot_or_shared(hot_filter.marking(shard, "bucket", "hot"))
            )
            for shard in shards
        ]
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), _node_set_hash())
        .filter("size > 1")
    )
    return entries.join(
        materialize(buckets.dropDuplicates(["size", "items"]).drop("items")), "bucket"
    )


def _filter_hot_or_shared(entries: DataFrame) -> DataFrame:
    """Keep entries that are `hot` or share their bucket, using one shuffle and one sort.

    Hot entries need not be co-located, so their keys are salted to spread them across all tasks.
    """
    toggle_salt = expr("IF(hot, bucket ^ xxhash64(node), bucket)")
    size = count("*").over(Window.partitionBy("bucket"))
    counted = entries.withColumn("bucket", toggle_salt).withColumn("size", size)
    return counted.filter("hot OR size > 1").select(toggle_salt.alias("bucket"), "node")


def _node_set_hash() -> Column:
    """Aggregate a group's nodes into an order-independent hash."""
    return bit_xor(xxhash64("node")).alias("items")


def connect_bucket_members(
    members: DataFrame, verify_pairs: PairVerifier, materialize: Materializer
) -> DataFrame:
    """Compute the result of `find_connected_components` from prefiltered entries.

    `members` is the output of `filter_shared_buckets` or `deduplicate_shared_buckets`.
    """
    members = materialize(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
    )
    components = connected_components(
        verify_pairs(materialize(_build_star_tiles(members, materialize)))
    )

    unresolved = members.filter(col("size") > 2)
    sample_size = _FIRST_WITNESSES
    while True:
        assignments = unresolved.join(components, "node", "left")
        assignments = materialize(
            assignments.select(
                "bucket", "node", coalesce("root", "node").alias("group")
            )
        )
        buckets = materialize(_find_unresolved_buckets(assignments))
        unresolved = assignments.join(buckets, "bucket")
        is_large = col("size") > sample_size * _WITNESS_GROWTH
        if buckets.filter(is_large).isEmpty():
            return _merged(
                components,
                materialize(_build_exhaustive_tiles(unresolved)),
                verify_pairs,
                materialize,
            )
        tiles = materialize(
            _build_sampled_tiles(unresolved.filter(is_large), sample_size)
        )
        components = _merged(components, tiles, verify_pairs, materialize)
        sample_size *= _WITNESS_GROWTH


def should_compare(tiles: DataFrame) -> Column:
    """Return a predicate for whether probe `one` and row `other` in a tile need to be compared."""
    is_candidate = expr(
        "one.group != other.group AND (one.node < other.node OR NOT other.mirrored)"
    )
    if "earlier" not in tiles.columns:
        return is_candidate
    return is_candidate & ~arrays_overlap("one.earlier", "other.earlier")


def _merged(
    components: DataFrame,
    tiles: DataFrame,
    verify_pairs: PairVerifier,
    materialize: Materializer,
) -> DataFrame:
    if tiles.isEmpty():
        return components
    merged_roots = connected_components(verify_pairs(tiles))
    remapped = components.join(merged_roots.toDF("root", "new_root"), "root", "left")
    return materialize(
        remapped.select("node", coalesce("new_root", "root").alias("root")).union(
            merged_roots
        )
    )


def _build_star_tiles(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Build tiles that compare each item with its bucket's hub.

    The hub is the item whose buckets have the largest total size, which is typically the original
    among near-duplicates.
    """
    hubs = materialize(
        members.groupBy("bucket").agg(F.max(struct("company", "node")).alias("hub"))
    )
    spokes = members.join(hubs, "bucket").filter(col("node") != col("hub.node"))
    tile = xxhash64("hub.node", _block_index(col("hub.company")))
    endpoints = stack(lit(2), lit(True), "hub.node", lit(False), "node").alias(
        "probe", "node"
    )
    tile_entries = spokes.select(tile.alias("tile"), endpoints).distinct()
    return tile_entries.withColumns({"group": col("node"), "mirrored": lit(False)})


def _find_unresolved_buckets(assignments: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, deduplicated by member set."""
    by_group = assignments.groupBy("bucket", xxhash64("group").alias("label")).agg(
        count("*").alias("n"), _node_set_hash()
    )
    buckets = by_group.groupBy("bucket").agg(
        max_by("label", "n").alias("largest"),
        F.sum("n").alias("size"),
        (F.sum("n") - F.max("n")).alias("strays"),
        bit_xor("items").alias("items"),
    )
    return buckets.filter("strays > 0").dropDuplicates(["items"])


def _build_sampled_tiles(rows: DataFrame, sample_size: int) -> DataFrame:
    """Build tiles that compare items outside a bucket's largest component with a sample.

    Each bucket draws its own sample of about `sample_size` items.
    """
    is_sampled = pmod(xxhash64("bucket", "node"), col("size")) < sample_size
    tile_entries = _assign_grid_tiles(is_sampled, lit(sample_size))
    return rows.select(tile_entries, "node", "group", lit(False).alias("mirrored"))


def _build_exhaustive_tiles(rows: DataFrame) -> DataFrame:
    """Build tiles that compare items outside a bucket's largest component with the whole bucket.

    Each pair is assigned to its smallest shared bucket.
    """
    node_window = Window.partitionBy("node").orderBy("size", "bucket")
    earlier_buckets = collect_list("bucket").over(
        node_window.rowsBetween(-_MAX_TRACKED_BUCKETS, -1)
    )
    tile_entries = _assign_grid_tiles(lit(True), col("size"))
    mirrored = _is_outside_largest_group().alias("mirrored")
    return rows.withColumn("earlier", earlier_buckets).select(
        tile_entries, "node", "group", mirrored, "earlier"
    )


def _assign_grid_tiles(is_target: Column, others: Column) -> Column:
    """Explode an item into `tile` and `probe` rows in its bucket's probe-by-target grid.

    Probes are the items outside the largest component, and `others` is the number of targets.
    """

    def build_tile_entry(row: Column, column: Column, is_probe: bool) -> Column:
        tile = xxhash64("bucket", row, column)
        return struct(tile.alias("tile"), lit(is_probe).alias("probe"))

    n_probes = col("strays")
    as_probe = transform(
        _all_block_indices(others),
        lambda block: build_tile_entry(_block_index(n_probes), block, True),
    )
    as_target = transform(
        _all_block_indices(n_probes),
        lambda block: build_tile_entry(block, _block_index(others), False),
    )
    as_both = when(_is_outside_largest_group() & is_target, concat(as_probe, as_target))
    return inline(
        as_both.when(_is_outside_largest_group(), as_probe).when(is_target, as_target)
    )


def _is_outside_largest_group() -> Column:
    return xxhash64("group") != col("largest")


def _block_index(n_items: Column) -> Column:
    return pmod(xxhash64("node"), ceil(n_items / TILE_SIDE))


def _all_block_indices(n_items: Column) -> Column:
    return sequence(lit(0).cast("long"), ceil(n_items / TILE_SIDE) - 1)
