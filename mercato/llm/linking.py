"""Groups of linked items: candidate buckets, exact checks of pairs, and distributed union-find.

Only connectivity matters, so a bucket of alike items never needs all its pairs.
In each round a few members of a bucket are compared with all members that are
not yet connected to them, and then leave the bucket. A bucket is done when the
members left in it belong to one group. Large groups of copies close after a
round or two, and no link that candidates could show is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize

FIRST_PIVOTS, MORE_PIVOTS = 4, 64
PARITY_LONGS = 8


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (a, b): node and component, its smallest node.

    Union-find by minimum labels: in turn, each node hands its larger and its
    smaller neighbours to the smallest one, until every node hangs on its root.
    Minima are combined before each shuffle. Every round is stored in the shared
    folder, so a lost executor costs one round at most.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").where("a != b").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two arrays of distinct values have a Jaccard similarity of at least ``percent``."""
    both = F.size(F.array_intersect(a, b)).cast("long")
    return both * 100 >= (F.size(a) + F.size(b) - both) * percent


def _size_classes(percent: int) -> Column:
    """The two size classes of a set; sets near enough in size to be similar share at least one."""
    step = max(math.log(100 / percent), 1e-6) * (1 + 1e-9)
    first = F.floor(F.log("size") / step)
    return F.array(first, first + 1)


def _parities(values: str) -> Column:
    """Which of 64 * PARITY_LONGS places an odd number of a set's values fall on, as bits.

    A value that only one of two sets has changes one bit, so the sets differ in at
    least as many values as their parities differ in bits.
    """
    return F.array(*(F.expr(
        f"aggregate(filter({values}, v -> pmod(shiftright(v, 6), {PARITY_LONGS}) = {i}), 0L, "
        "(bits, v) -> bits ^ shiftleft(1L, cast(v & 63 as int)))") for i in range(PARITY_LONGS)))


def _near_enough(a: str, b: str, percent: int) -> Column:
    """False only for sets that cannot be ``similar``, by their sizes and parities."""
    size = lambda item: F.col(f"{item}size")
    differ = sum((F.bit_count(F.col(f"{a}parities")[i].bitwiseXOR(F.col(f"{b}parities")[i]))
                  for i in range(PARITY_LONGS)), F.lit(0))
    differ = F.greatest(differ, F.abs(size(a) - size(b))).cast("long")
    return differ * (100 + percent) <= (size(a) + size(b)) * (100 - percent)


def linked_groups(members: DataFrame, sets: DataFrame, percent: int, likely=None, alike=None) -> DataFrame:
    """Groups of items linked by similarity: node and component, for linked items only.

    ``members`` (bucket, id) puts candidates in common buckets; ``sets`` (id,
    values) holds the distinct values of every item in a bucket. Two items of a
    bucket are linked when their sets are ``similar``. With ``likely``, ``sets``
    also has a small column ``sketch``; pairs for whose two sketches ``likely``
    is false are not compared in full. With ``alike``, a function of two columns
    ``values`` that hold something else than sets, it decides instead, and ``sets``
    also has the size and the parities of each set.
    """
    facts = ["size", "parities"] if alike else [F.size("values").alias("size"), _parities("values").alias("parities")]
    sizes = sets.select("id", *facts, *(["sketch"] if likely else []))
    live = materialize(members.select("bucket", "id").distinct().join(sizes, "id"), "bucket-members")
    groups, pivots = None, FIRST_PIVOTS
    while True:
        tagged = live.withColumn("component", F.col("id")) if groups is None else (
            live.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
        still = (tagged.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select("bucket"))
        tagged = materialize(tagged.join(still, "bucket").select("bucket", "component", *sizes.columns), "bucket-members")
        if tagged.isEmpty():
            break
        # The same items lead in all their buckets, so most pairs of different buckets coincide.
        leaders = (tagged.groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(pivots)).alias("part"))
                   .agg(F.min(F.struct(F.xxhash64(F.lit(1), "id").alias("order"), "component", *sizes.columns)).alias("leader"))
                   .select("bucket", "leader"))
        near = _near_enough("", "leader.", percent)
        if likely:
            near &= likely(F.col("sketch"), F.col("leader.sketch"))
        pairs = (tagged.join(leaders, "bucket").where((F.col("component") != F.col("leader.component")) & near)
                 .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct())
        links = (pairs.join(sets.select(F.col("id").alias("a"), F.col("values").alias("a_values")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("values").alias("b_values")), "b")
                 .where(alike(F.col("a_values"), F.col("b_values")) if alike else
                        similar(F.col("a_values"), F.col("b_values"), percent)).select("a", "b"))
        if groups is not None:
            links = links.union(groups.where("node != component").select("node", "component"))
        groups = connected_components(links)
        compared = leaders.select("bucket", F.col("leader.id").alias("id"))
        live = tagged.drop("component").join(compared, ["bucket", "id"], "left_anti")
        if pivots == FIRST_PIVOTS:  # what is still open is dealt out by size
            live = (live.withColumn("class", F.explode(_size_classes(percent)))
                    .withColumn("bucket", F.xxhash64("bucket", "class")).drop("class"))
        pivots *= MORE_PIVOTS
    if groups is None:
        return live.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    return groups
