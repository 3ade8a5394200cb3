"""Partition sets into tiles of bounded size so that every similar pair shares a tile.

Shingles are ordered by ascending global frequency. Two similar sets share a shingle in their
prefixes under that order. Shingles with roughly equal frequency and the same minimum set key form a
`bundle`, so near-duplicates are compared once rather than once per shingle. The sets with a given
bundle in their prefix form a group, which is split where set sizes differ too much and divided into
blocks if it is large. A tile consists of one or two blocks. It emits a link count and a root for
each set, never individual pairs.

Sets of equal size that differ only in shingles found in no other set are equivalent, for example
templated pages that differ only in a serial number. Equivalent sets have the same links, so only
one representative of each equivalence class (`kind`) is assigned to tiles.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadwright.llm.frames import filter_by_key, get_shuffle_partitions
from loadwright.llm.similarity.skipping import find_similar_sets
from loadwright.operators.skew import skew_aware_lookup
from loadwright.sources.scratch import stage

BLOCK_SHINGLES = 1 << 19
# Minimum number of sets per block when a group is split further to increase parallelism.
_MIN_SETS = 96


def link_similar_sets(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Link similar `sets` (key, copies, shingles), which must be distinct and materialised.

    Returns rows (key, root, links), where `root` is a key reachable from `key`. Summing `links` for
    a key gives the total number of copies of the sets similar to it.
    """
    prefixes = stage(_prefix_bundles(sets, threshold))
    class_members = prefixes.filter(size("earlier") == 0).select("key", "kind")
    class_members = class_members.join(sets.select("key", "copies"), "key")
    representatives = stage(
        class_members.groupBy("kind").agg(
            F.min("key").alias("key"), F.sum("copies").alias("copies")
        )
    )
    representative_prefixes = stage(
        prefixes.drop("kind").join(representatives.drop("kind"), "key")
    )
    tile_links = stage(
        _join_tiles(
            representative_prefixes, sets.drop("copies"), threshold, block_shingles
        )
    )

    inter_class_links = tile_links.groupBy("key").agg(F.sum("links").alias("outward"))
    class_totals = representatives.join(inter_class_links, "key", "left").select(
        "kind", col("key").alias("root"), col("copies").alias("all_copies"), "outward"
    )
    overlap = col("kind.shared")
    union_size = 2 * col("kind.size") - col("kind.shared")
    intra_class_links = when(
        _meets_threshold(overlap, union_size, threshold),
        col("all_copies") - col("copies"),
    )
    return (
        skew_aware_lookup(class_members, class_totals, {"kind": col("kind")})
        .select(
            "key",
            "root",
            (zeroifnull("outward") + zeroifnull(intra_class_links)).alias("links"),
        )
        .filter(col("links") > 0)
        .union(tile_links.withColumn("links", lit(0)))
    )


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _join_tiles(
    prefixes: DataFrame, sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    groups = stage(_group_size_bands(prefixes, block_shingles))
    join_keys = {name: col(name) for name in ("bundle", "band")}
    members = stage(skew_aware_lookup(prefixes, groups, join_keys, "inner"))
    # Assign a group's tiles to consecutive partitions. Hash partitioning would make some collide.
    num_partitions = get_shuffle_partitions(sets)
    first_partition = pmod(xxhash64("bundle", "run"), num_partitions)
    tile_keys = ["task", "bundle", "run", "low", "high"]
    return (
        members.join(filter_by_key(sets, members), "key")
        .withColumn("block", pmod("key", "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("task", first_partition + expr("high * (high + 1) div 2 + low"))
        .withColumn("task", pmod("task", num_partitions).cast("int"))
        .select(*tile_keys, "block", "key", "copies", "earlier", "shingles")
        .repartitionById(num_partitions, "task")
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _link(tile, threshold), "key long, root long, links long"
        )
    )


def _prefix_bundles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per bundle in each set's prefix, with the preceding bundles in `earlier`.

    Each row also includes the set's size `band` and its equivalence class, `kind`.
    """
    postings = sets.withColumn("size", size("shingles").cast("long")).select(
        "key", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            ceil(log2(F.count("*"))).alias("rarity"), F.min("key").alias("first_holder")
        )
        .filter(col("rarity") > 0)
    )
    set_bundles = (
        skew_aware_lookup(
            postings, stage(shared_shingles), {"shingle": col("shingle")}, "inner"
        )
        .groupBy("key", "size", "rarity", "first_holder")
        .agg(
            F.count("*").alias("count"),
            bit_xor("shingle").alias("digest"),
            bit_xor(xxhash64("shingle")).alias("second_digest"),
        )
        .withColumn("bundle", xxhash64("rarity", "first_holder"))
    )
    ascending_window = Window.partitionBy("key").orderBy("rarity", "first_holder")
    descending_window = Window.partitionBy("key").orderBy(
        desc("rarity"), desc("first_holder")
    )
    # This width ensures that similar sets fall in the same or adjacent size bands.
    band_width = 0.001 - math.log(threshold)
    set_window = Window.partitionBy("key")
    class_key = struct(
        "size",
        F.sum("count").over(set_window).alias("shared"),
        *(
            bit_xor(name).over(set_window).alias(name)
            for name in ("digest", "second_digest")
        ),
    )
    return (
        set_bundles.withColumns(
            {"unread": F.sum("count").over(descending_window), "kind": class_key}
        )
        .filter(_meets_threshold(col("unread"), col("size"), threshold))
        .select(
            "key",
            "kind",
            "size",
            "bundle",
            floor(log("size") / band_width).alias("band"),
            collect_list("bundle")
            .over(ascending_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("earlier"),
        )
    )


def _group_size_bands(prefixes: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each (bundle, band) to a `run` of adjacent bands and compute the run's block count."""
    bands = prefixes.groupBy("bundle", "band").agg(
        F.count("*").alias("sets"), F.sum("size").alias("shingles")
    )
    run_id = col("band") - row_number().over(
        Window.partitionBy("bundle").orderBy("band")
    )
    totals = {
        c: F.sum(c).over(Window.partitionBy("bundle", "run"))
        for c in ("sets", "shingles")
    }
    blocks_for_parallelism = lit(math.isqrt(2 * get_shuffle_partitions(prefixes)))
    num_blocks = greatest(
        ceil(col("shingles") / block_shingles),
        least(ceil(col("sets") / _MIN_SETS), blocks_for_parallelism),
    )
    return (
        bands.withColumn("run", run_id)
        .withColumns(totals)
        .filter(col("sets") > 1)
        .select("bundle", "band", "run", num_blocks.alias("blocks"))
    )


def _link(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compute link counts and local roots for the sets in one tile.

    To avoid double counting, pairs that share an earlier bundle are skipped, and a two-block tile
    only counts pairs that span both blocks.
    """
    keys, copies, block, low, high = (
        tile[column].to_numpy() for column in ("key", "copies", "block", "low", "high")
    )
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    earlier_bundles = [set(bundles) for bundles in tile["earlier"].to_pylist()]

    roots = keys.copy()
    links = np.zeros(len(keys), np.int64)
    for set_id, matches in find_similar_sets(
        sets.flatten().to_numpy(), sizes, block == low, threshold
    ):
        matches = matches[
            matches > set_id if low[0] == high[0] else block[matches] == high[0]
        ]
        if earlier_bundles[set_id]:
            matches = matches[
                [
                    earlier_bundles[set_id].isdisjoint(earlier_bundles[match_id])
                    for match_id in matches
                ]
            ]
        if len(matches):
            links[set_id] += copies[matches].sum()
            links[matches] += copies[set_id]
            roots_to_merge = np.unique(np.append(roots[matches], roots[set_id]))
            roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
    return pa.table({"key": keys, "root": roots, "links": links}).filter(links > 0)
