"""Candidate pairs from band keys, and groups from links, without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import released
from farebox.session import broadcast_if_small, cut_lineage

#: Links in one partition. Links are few next to the rows that they are from, so they take fewer tasks.
PART_LINKS = 500_000
#: Buckets of each id, the most common ones, in which the first round looks.
FIRST_BUCKETS = 7
#: Numbers in the profiles of a block of members, which bounds the memory of a task; each member counts as so many more.
BLOCK_SIZE, MEMBER_SIZE = 500_000, 500

#: Takes the profiles of several members, as all their numbers and the place where each begins, and
#: gives a function from the number of a member to a mask of those that are similar to it.
Alike = Callable[[np.ndarray, np.ndarray], Callable[[int], np.ndarray]]


def shared_buckets(bands: DataFrame, id_col: str = "id", bands_col: str = "bands") -> DataFrame:
    """``(id, buckets)``: for each id the band keys that others have at the same place, the most common first.

    Ids that share no key are left out.
    """
    keys = bands.select(F.col(id_col).alias("id"), F.posexplode(bands_col).alias("band", "key")).select("id", F.xxhash64("band", "key").alias("bucket"))
    shared = cut_lineage(keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    met = keys.join(broadcast_if_small(shared), "bucket").groupBy("id").agg(F.collect_list(F.struct("size", "bucket")).alias("found"))
    return met.select("id", F.sort_array("found", asc=False)["bucket"].alias("buckets"))


def _first_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs of each id with one member of each of its most common buckets."""
    rows = members.select("id", F.explode(F.slice("buckets", 1, FIRST_BUCKETS)).alias("bucket"))
    leaders = rows.groupBy("bucket").agg(F.max_by("id", F.xxhash64("id")).alias("leader"))
    met = rows.join(broadcast_if_small(leaders), "bucket").where("id <> leader")
    return met.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _links_apart(members: DataFrame, groups: DataFrame | None, profiles: DataFrame, alike: Alike) -> DataFrame:
    """Links ``(a, b)`` between groups that have similar members in one bucket, by a look at all such members.

    A bucket is dealt into blocks of bounded size, and every two blocks meet in one cell.  Of the
    links in a cell only as many are given as join its groups.
    """
    known = members.select("id", F.col("id").alias("group"), "buckets")
    if groups is not None:
        known = members.join(broadcast_if_small(groups), "id", "left").select("id", F.coalesce("group", "id").alias("group"), "buckets")
    sized = known.join(broadcast_if_small(profiles.select("id", (F.size("profile") + MEMBER_SIZE).cast("long").alias("size"))), "id")
    rows = cut_lineage(sized.select("id", "group", "size", F.explode("buckets").alias("bucket")))
    apart = rows.groupBy("bucket").agg((F.min("group") < F.max("group")).alias("apart"), F.ceil(F.sum("size") / BLOCK_SIZE).alias("blocks")).where("apart")
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = rows.join(broadcast_if_small(apart), "bucket").select("id", "group", "bucket", "blocks", own.alias("own"), other.alias("other")).where("own <> other or blocks = 1")
    cells = dealt.select("id", "group", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))

    def compare(cell: pa.Table) -> pa.Table:
        names, group, sizes = np.unique(cell["group"].to_numpy(), return_inverse=True, return_counts=True)
        profile = cell["profile"].combine_chunks()
        links, joined = [], np.arange(len(names))
        if len(names) > 1:
            like = alike(profile.flatten().to_numpy(), np.append(0, np.cumsum(profile.value_lengths().to_numpy())))
            # Of two members in different groups, one at least is outside the largest group.
            for x in np.flatnonzero(group != sizes.argmax()):
                found = np.unique(joined[group[like(x)]])
                if len(found) > 1:
                    links += [(names[found[0]], names[g]) for g in found[1:]]
                    joined[np.isin(joined, found)] = found[0]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cells.join(profiles, "id").groupBy("cell").applyInArrow(lambda cell: released(compare(cell)), "a long, b long").distinct()


def group_by_links(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], profiles: DataFrame, alike: Alike) -> DataFrame:
    """Groups, as ``(id, group)``, of all ids that share a bucket and are similar; ids without a link are left out.

    ``members`` are those of ``shared_buckets``, and ``profiles`` has an array ``profile`` for each.
    First ``confirm`` picks the similar ones of a few pairs, which joins most of a large group.
    Then all members of a bucket that are still in different groups are compared by ``alike``, so
    that no link within a bucket is lost.
    """
    parts = members.count() // PART_LINKS + 1
    pairs = cut_lineage(_first_pairs(members).coalesce(parts))
    # Written before there are fewer parts, so that many tasks compare the pairs.
    links = cut_lineage(cut_lineage(confirm(pairs)).coalesce(parts))
    groups = None if links.isEmpty() else link_groups(links)
    links = cut_lineage(cut_lineage(_links_apart(members, groups, profiles, alike)).coalesce(parts))
    if not links.isEmpty():
        groups = link_groups(links) if groups is None else _join_groups(groups, links, parts)
    return groups if groups is not None else members.select("id", F.col("id").alias("group")).limit(0)


def _join_groups(groups: DataFrame, links: DataFrame, parts: int) -> DataFrame:
    """The groups after new links; only those that the links join change."""
    old = groups.toDF("x", "g")
    ends = links.join(old.toDF("a", "ga"), "a", "left").join(old.toDF("b", "gb"), "b", "left")
    joined = link_groups(ends.select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b"))).toDF("g", "to")
    moved = old.join(joined, "g", "left").select(F.col("x").alias("id"), F.coalesce("to", "g").alias("group"))
    return cut_lineage(moved.union(joined).distinct().coalesce(parts))


def link_groups(links: DataFrame) -> DataFrame:
    """Smallest id of the group of each linked id, as ``(id, group)``.

    Every round links all neighbours of an id to the smallest of them, first the larger ones and
    then the smaller ones, until each group is a star around its smallest id.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo")
    parts = links.count() // PART_LINKS + 1
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")).coalesce(parts)
        large = both.join(smallest, "node").where("other > node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).coalesce(parts)
        smallest = large.groupBy("hi").agg(F.min("lo").alias("least")).coalesce(parts)
        moved = large.join(smallest, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = cut_lineage(moved.coalesce(parts).union(smallest).distinct().coalesce(parts))
        rows, nodes = edges.agg(F.count("*"), F.count_distinct("hi")).first()
        if rows == nodes and edges.join(edges.select(F.col("hi").alias("lo")), "lo", "left_semi").isEmpty():
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("group"))
