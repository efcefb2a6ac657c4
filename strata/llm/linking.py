"""Join rows of candidate groups into classes without comparing all pairs of a group.

In every group the most central member is compared with all others, which links a large
group of near copies in one pass. Members that stay apart from it are compared with
further central members, thirty-two times as many in each pass, until every pair of a group
has been compared, is linked already, or cannot be similar. What a member shares with
nobody bounds its similarity to anybody, and how much two members hold in each of a few
parts of all items bounds what they can share. Heavily changed copies drop out by these
bounds, without a comparison of their texts. So no link is lost, and the comparisons follow
the number of rows except for groups of many members that are almost, but not quite, similar.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.components import component_labels
from strata.operators.staging import Staging

_GROWTH = 32
_LISTED = 64
_PARTS = 64
# What is known of a member when it leads the comparisons of its bucket.
_LED = ["node", "label", "size", "common", "parts"]


def _still_apart(staging: Staging, members: DataFrame, ratio: float) -> DataFrame:
    """Members that may still find a partner of another class in their group.

    Two bags are similar only if their sizes together are at most ``ratio`` times what
    either shares with other bags; the smallest bag of a group is the easiest partner.
    """
    groups = members.groupBy("bucket").agg(F.min("size").alias("least"))
    able = staging.keep_together(
        members.join(groups, "bucket").where(F.col("size") + F.col("least") <= ratio * F.col("common") + 1e-6))
    mixed = (able.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("bucket"))
    return able.join(mixed, "bucket").drop("least")


def _buckets(rows: DataFrame, node: str, name: str) -> DataFrame:
    """The first buckets of each node in ascending order, a bounded list."""
    return rows.groupBy(node).agg(F.slice(F.array_sort(F.collect_set("bucket")), 1, _LISTED).alias(name))


def _common(staging: Staging, members: DataFrame, items: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``size`` of each node's bag, and how much of it, ``common``, occurs in other nodes too.

    ``parts`` splits ``common`` by the items' low bits, so two bags share no more than the
    sum of the smaller entries.
    """
    bags = staging.keep_together(items(members.select("node").distinct()))
    known = bags.groupBy("item").agg((F.count("*") > 1).cast("long").alias("other"))
    part = F.pmod("item", F.lit(_PARTS)).cast("int").alias("part")
    by_part = bags.join(known, "item").groupBy("node", part).agg(
        F.sum("n").alias("size"), F.sum(F.col("n") * F.col("other")).alias("common"))
    filled = F.map_from_entries(F.collect_list(F.struct("part", F.col("common").cast("int"))))
    return by_part.groupBy("node").agg(
        F.sum("size").alias("size"), F.sum("common").alias("common"), filled.alias("filled")).select(
        "node", "size", "common", F.transform(F.sequence(F.lit(0), F.lit(_PARTS - 1)),
                                              lambda k: F.coalesce(F.try_element_at("filled", k), F.lit(0))).alias("parts"))


def _shared_at_most(left: str, right: str) -> Column:
    """The most that two bags can share, by their ``parts``."""
    return reduce(add, [F.least(F.get(left, F.lit(k)), F.get(right, F.lit(k))) for k in range(_PARTS)])


def _relabelled(staging: Staging, labels: DataFrame | None, found: DataFrame) -> DataFrame:
    """Labels of all linked nodes after new links, which join whole classes by their labels."""
    if labels is None:
        return component_labels(found)[0]
    ends = [labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label")) for side in ("src", "dst")]
    joined = found.join(ends[0], "src", "left").join(ends[1], "dst", "left").select(
        F.coalesce("src_label", "src").alias("src"), F.coalesce("dst_label", "dst").alias("dst"))
    merged = component_labels(joined)[0].withColumnsRenamed({"node": "old", "label": "new"})
    known = labels.unionByName(merged.select(F.col("old").alias("node"), F.col("old").alias("label"))).distinct()
    return staging.keep_together(known.join(merged, F.col("label") == F.col("old"), "left")
                                 .select("node", F.coalesce("new", "label").alias("label")).distinct())


def link_members(members: DataFrame, alike: Callable[[DataFrame], DataFrame],
                 items: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame | None:
    """``node`` and ``label``, the smallest node of its class, for all nodes with a link.

    ``members`` has long columns ``bucket`` and ``node``. ``alike`` takes pairs ``src``
    and ``dst`` and returns those whose bags have a Jaccard similarity of ``threshold`` or
    more; ``items`` returns the bags of given nodes as ``node``, ``item`` (once per node)
    and its count ``n``. None if there are no links.
    """
    ratio = (1 + threshold) / threshold
    staging = Staging(members.sparkSession)
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = staging.keep_together(members.join(sizes, "bucket"))
    central = shared.groupBy("node").agg(F.sum("size").alias("central"))
    left = staging.keep_together(shared.join(central, "node").select(
        "bucket", "node", "central", F.col("node").alias("label"), F.lit(0).cast("long").alias("size"),
        F.lit(0).cast("long").alias("common"), F.lit(None).cast("array<int>").alias("parts")))
    staging.drop(shared)
    labels, pivots = None, 1
    while not left.isEmpty():
        first = F.max_by(F.struct(*_LED), F.struct("central", -F.col("node"))).alias("lead")
        if pivots == 1:  # an aggregate, since a bucket may hold a great part of all texts
            chosen = left.groupBy("bucket").agg(first).select("bucket", "lead.*")
        else:
            order = Window.partitionBy("bucket").orderBy(F.desc("central"), "node")
            few = staging.is_small(left)
            left = left.withColumn("leads", F.row_number().over(order) <= pivots)
            chosen = left.where("leads").select("bucket", *_LED)
        chosen = chosen.withColumnsRenamed({c: f"pivot_{c}" for c in _LED}).withColumnRenamed("pivot_node", "pivot")
        possible = ((F.col("label") != F.col("pivot_label"))
                    & (F.col("size") + F.col("pivot_size") <= ratio * F.least("common", "pivot_common") + 1e-6))
        sides = left, chosen
        if pivots > 1:
            # A pair that meets in several buckets is joined in the first of them, and two pivots only once.
            sides = (left.join(_buckets(left, "node", "buckets"), "node"),
                     chosen.join(_buckets(chosen, "pivot", "pivot_buckets"), "pivot"))
            earliest = F.array_min(F.array_intersect("buckets", "pivot_buckets"))
            possible &= (~F.col("leads") | (F.col("node") < F.col("pivot")))
            possible &= F.col("size") + F.col("pivot_size") <= ratio * _shared_at_most("parts", "pivot_parts") + 1e-6
            possible &= F.coalesce(earliest, "bucket") >= F.col("bucket")
            if few:  # many comparisons of few rows: every core takes a share of each bucket
                cores = members.sparkSession.sparkContext.defaultParallelism
                sides = sides[0].repartition(2 * cores), F.broadcast(sides[1])
        pairs = (sides[0].join(sides[1], "bucket").where(possible)
                 .select(F.least("node", "pivot").alias("src"), F.greatest("node", "pivot").alias("dst")).distinct())
        found = staging.keep_together(alike(pairs).select("src", "dst"))
        rest = left.join(chosen.select("bucket", F.col("pivot").alias("node")), ["bucket", "node"], "left_anti")
        if not found.isEmpty():
            labels = _relabelled(staging, labels, found)
            rest = (rest.withColumnRenamed("label", "own").join(labels, "node", "left")
                    .withColumn("label", F.coalesce("label", "own")))
        rest = rest.select("bucket", "central", *_LED)
        if pivots == 1:  # bags are only measured for the few members that the first pass leaves apart
            apart = staging.keep_together(_still_apart(staging, rest, ratio))
            rest = apart.drop("size", "common", "parts").join(_common(staging, apart, items), "node")
        left = staging.keep_together(_still_apart(staging, rest, ratio).select("bucket", "central", *_LED))
        pivots *= _GROWTH
    return labels
