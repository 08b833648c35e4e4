"""Near-duplicate documents by exact Jaccard similarity of their word windows.

The join is a T-occurrence search.  A document's shingles are dealt by hash into ``p``
parts.  Sets that differ in at most ``d`` shingles have at least T = ``p - d`` parts in
common, so a document is on ``p`` inverted lists, one for each part, and meets a partner
on T of them.  Following DivideSkip, these lists are divided in two.  The ``d + 1``
shortest must hold any partner at least once, so only these are merged; the T - 1 long
ones are skipped, and what they hold is probed by binary search in the partner's sorted
set when a pair is verified.  The more shingles a part has, the fewer documents share all
of them: texts that only have a passage or common phrases in common hardly ever meet, and
the lists stay short however many texts there are.

Groups of copies make long merged lists, whose pairs are never enumerated:

* Documents with equal sets are one class from the start.
* Documents that only share a passage are told apart by bitmaps of a bit or two for each shingle.  The
  bits in which two bitmaps differ are at most the shingles in which the sets differ, so a pair
  that is too far apart there is never similar, and its sets are never sent anywhere.
* Where many members of a list may be linked, all that reach each other over such lists are one
  family.  A family is solved in one task up to ``TASK_MEMBERS``.
* A larger family gets a pivot: the shingles that most members have, as a small sample shows.  Members
  are from then on described by the shingles in which they differ from the pivot, and meet one
  document, the hub, which is nearest to it.  If two members are similar but share none of these
  differences, both are similar to the hub, which links them.  Only members that share a
  difference can be linked in another way, so what remains are the much shorter lists of shared
  differences.  Edits of a common original are few and scattered, so these lists grow with
  the family, not with its square.
* A list of differences is solved like a family; a longer one gets a pivot of its own.

Any set would do as a pivot, so the sample decides how long the lists are, never who is linked.
The result is exact for any group size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table, ship_package
from lodgekit.llm.wordhash import Words, mix
from lodgekit.operators.components import connected_components
from lodgekit.session import materialize, run_dir

SHINGLE_WORDS = 3
#: Documents link when 100 * shared >= SIMILARITY * all of their shingles.
SIMILARITY = 90
#: Up to so many members that may be linked are compared in pairs; more are solved as a family.
SHORT_MEMBERS = 12
#: Members of one list that one task compares, and bytes of their sets.
TASK_MEMBERS = 1000
TASK_BYTES = 64 << 20
#: About so many members of a longer list decide on its pivot.
PIVOT_MEMBERS = 64


def _sets(held: Words, n: int) -> Iterator[np.ndarray]:
    windows, bounds = held.windows(n)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield np.unique(windows[a:b])


def _most_apart(n: int, similarity: int) -> int:
    """In how many shingles a set of ``n`` and one that is as large or larger differ at most if they link."""
    return n * (100 - similarity) // similarity


def _merged_lists(shingles: np.ndarray, mixed: np.ndarray, similarity: int) -> np.ndarray:
    """Keys of the shortest lists that a set is on, as many as must hold each partner once.

    The number of parts follows from the smaller set's size, rounded to a power of two.
    A set little above such a power may have partners below it and is on their lists too.
    """
    n = len(shingles)
    level = max(1, n).bit_length() - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    keys = []
    for power, largest in ((level, n), (level - 1, (1 << level) - 1)):
        apart = _most_apart(largest, similarity)
        if apart == 0 or 100 * largest < similarity * n:
            continue
        # A few parts more than needed, so that those with hardly a shingle can be skipped.
        parts = _most_apart((2 << power) - 1, similarity) * 5 // 4 + 3
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        bounds = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
        names = mix(np.arange(parts, dtype=np.uint64) + np.uint64(power + 1 << 40))
        lists = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ names)
        keys.append(lists[np.lexsort((lists, -np.diff(bounds)))[: apart + 1]])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _bitmap(shingles: np.ndarray) -> bytes:
    """For each slot of the hash space whether an odd number of shingles fall into it."""
    slots = 1 << max(6, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _folded(bitmap: bytes, size: int) -> np.ndarray:
    """The bitmap that the same shingles have with only ``size`` bytes of slots."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8), axis=0)


def _describe(docs: DataFrame, words: int, similarity: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, held in Words.parts(batch.column(1)):
                sizes, sums, folds, merged, bitmaps = [], [], [], [], []
                for shingles in _sets(held, words):
                    mixed = mix(shingles)
                    sizes.append(len(shingles))
                    sums.append(int(shingles.sum()))
                    folds.append(int(np.bitwise_xor.reduce(mixed)))
                    bitmaps.append(_bitmap(shingles))
                    merged.append(_merged_lists(shingles, mixed, similarity))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(sums, np.uint64).view(np.int64)),
                        pa.array(np.array(folds, np.uint64).view(np.int64)),
                        pa.array(merged, pa.list_(pa.int64())),
                        pa.array(bitmaps, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "sum", "fold", "merged", "bitmap"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, sum long, fold long, merged array<long>, bitmap binary")


def _stored_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, held in Words.parts(batch.column(1)):
                sets = [s.tobytes() for s in _sets(held, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], ["doc_id", "shingles"]
                )

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def _next_keys(difference: np.ndarray, key: int, n: int, similarity: int) -> np.ndarray:
    """Keys under which a document with ``n`` shingles meets all partners that share one of its differences.

    A partner differs from the document in few shingles, so in any common order the
    first shared difference is among the first of both.
    """
    order = difference[: _most_apart(n, similarity) + 1]
    return mix(order ^ mix(np.full(1, key, np.int64).view(np.uint64))).view(np.int64)


def _links(n: np.ndarray, m: np.ndarray, differing: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles that differ in so many are similar enough."""
    return 100 * (n + m - differing) >= similarity * (n + m + differing)


def _verify(pairs: DataFrame, similarity: int) -> DataFrame:
    """The ``(doc_id, pivot)`` that link, of pairs with both sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for mine, its in zip(*(batch.column(i).to_pylist() for i in (2, 3)), strict=True):
                a, b = np.frombuffer(mine, np.uint64), np.frombuffer(its, np.uint64)
                # What the skipped lists hold is probed here: a binary search of one sorted set in the other.
                shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                keep.append(bool(_links(len(a), len(b), len(a) + len(b) - 2 * shared, similarity)))
            yield batch.select(["doc_id", "pivot"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "doc_id long, pivot long")


def _pivots(lists: DataFrame) -> DataFrame:
    """``(key, pivot)``: the shingles that more than half of a list's sampled members have."""

    def most(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(d, np.uint64) for d in group["difference"].to_pylist()]
        values, seen = np.unique(np.concatenate(sets), return_counts=True)
        return pa.table({"key": group["key"][:1], "pivot": pa.array([values[2 * seen > len(sets)].tobytes()], pa.binary())})

    sample = lists.where((F.pmod(F.xxhash64("doc_id", "key"), "members") < PIVOT_MEMBERS) | (F.col("doc_id") == F.col("least")))
    return sample.select("key", "difference").groupBy("key").applyInArrow(most, "key long, pivot binary")


def _from_pivot(lists: DataFrame, similarity: int) -> DataFrame:
    """``(key, doc_id, n, difference, distance)`` of members with their list's pivot.

    The member of the least ``distance`` is the hub.  Distances are weighed by size so that two
    members that link without a shared difference both link to it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differences, distances = [], []
            for n, mine, its in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                apart = np.setxor1d(np.frombuffer(mine, np.uint64), np.frombuffer(its, np.uint64), assume_unique=True)
                differences.append(apart.tobytes())
                distances.append((100 + similarity) * len(apart) - (100 - similarity) * n)
            columns = [*batch.columns[:3], pa.array(differences, pa.binary()), pa.array(distances, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "n", "difference", "distance"])

    both = lists.select("key", "doc_id", "n", "difference").join(_pivots(lists), "key")
    return both.mapInArrow(run, "key long, doc_id long, n long, difference binary, distance long")


def _meet_hub(members: DataFrame, similarity: int) -> DataFrame:
    """For each member of a list and the list's hub: whether they link, and where else the member may be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, keys = [], []
            for key, n, mine, m, its in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 5, 6)), strict=True):
                a, b = np.frombuffer(mine, np.uint64), np.frombuffer(its, np.uint64)
                linked.append(bool(_links(n, m, len(np.setxor1d(a, b, assume_unique=True)), similarity)))
                keys.append(_next_keys(a, key, n, similarity))
            columns = [*batch.columns[:5], pa.array(linked, pa.bool_()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["pivot", "doc_id", "n", "difference", "hub", "linked", "keys"])

    hubs = members.groupBy("key").agg(F.min(F.struct("distance", "doc_id", "n", "difference")).alias("h"))
    others = members.join(hubs, "key").where(F.col("doc_id") != F.col("h.doc_id"))
    others = others.select("key", "doc_id", "n", "difference", F.col("h.doc_id").alias("hub"), F.col("h.n").alias("m"), F.col("h.difference").alias("its"))
    return others.mapInArrow(run, "pivot long, doc_id long, n long, difference binary, hub long, linked boolean, keys array<long>")


def _components(near: np.ndarray) -> Iterator[np.ndarray]:
    """Members that reach each other through ``near``, for each such group of two or more; the least comes first."""
    left = near.any(axis=1)
    for start in range(len(near)):
        if left[start]:
            reached = frontier = np.arange(len(near)) == start
            while frontier.any():
                frontier = near[frontier].any(axis=0) & ~reached
                reached = reached | frontier
            left &= ~reached
            if reached.sum() > 1:
                yield np.flatnonzero(reached)


def _shared_lists(classes: DataFrame) -> DataFrame:
    """``(key, doc_id, members, pivot, who, who_else)`` for every entry of a merged list with two members or more.

    Most lists have one member only, so entries are sent once and described where they meet.
    """
    together = Window.partitionBy("key")
    about = {
        "members": F.count(F.lit(1)),
        "pivot": F.min("doc_id"),
        "who": F.bit_xor(F.xxhash64("doc_id")),
        "who_else": F.bit_xor(F.xxhash64("doc_id", F.lit(1))),
    }
    entries = classes.select(F.explode("merged").alias("key"), F.col("first_doc").alias("doc_id"))
    return entries.withColumns({name: value.over(together) for name, value in about.items()}).where("members > 1")


def _possible_pairs(pairs: DataFrame, bitmaps: DataFrame, similarity: int) -> DataFrame:
    """The ``(doc_id, pivot)`` whose bitmaps leave a link possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, mine, its in zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True):
                size = min(len(mine), len(its))
                apart = np.bitwise_count(_folded(mine, size) ^ _folded(its, size)).sum(dtype=np.int64)
                keep.append(bool(_links(n, m, apart, similarity)))
            yield batch.select(["doc_id", "pivot"]).filter(pa.array(keep, pa.bool_()))

    its = bitmaps.select(F.col("doc_id").alias("pivot"), F.col("n").alias("m"), F.col("bitmap").alias("its"))
    both = pairs.join(bitmaps, "doc_id").join(its, "pivot").select("doc_id", "pivot", "n", "m", "bitmap", "its")
    return both.mapInArrow(run, "doc_id long, pivot long")


def _possible_on_lists(lists: DataFrame, similarity: int) -> DataFrame:
    """``(doc_id, pivot, direct)`` to verify for lists of up to ``TASK_MEMBERS``, by the members' bitmaps.

    Members that may be linked through others of the list form a group; those of a
    small one give all their possible pairs, those of a large one meet its least document.
    """

    def solve(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        doc_id, n, bitmaps = group["doc_id"].to_numpy(), group["n"].to_numpy(), group["bitmap"].to_pylist()
        sizes = np.array([len(b) for b in bitmaps])
        apart = np.zeros(len(n), np.int64)
        for size in np.unique(sizes):
            least, mine = min(size, sizes[0]), np.flatnonzero(sizes == size)
            table = np.stack([_folded(bitmaps[i], least) for i in mine])
            apart[mine] = np.bitwise_count(table ^ _folded(bitmaps[0], least)).sum(axis=1, dtype=np.int64)
        if _links(n[0], n, apart, similarity - 10).all():
            # Copies of one text, as far as can be told: all meet the first, without comparing each with each.
            return pa.table({"doc_id": doc_id[1:], "pivot": np.full(len(n) - 1, doc_id[0]), "direct": np.zeros(len(n) - 1, bool)})
        near = np.zeros((len(n), len(n)), bool)
        for size in np.unique(sizes):
            mine = sizes == size
            fitting = np.flatnonzero((sizes >= size) & (similarity * n <= 100 * n[mine].max()))
            table = np.stack([_folded(bitmaps[i], size) for i in fitting])
            for row in np.flatnonzero(mine[fitting]):
                apart = np.bitwise_count(table ^ table[row]).sum(axis=1, dtype=np.int64)
                near[fitting[row], fitting] = _links(n[fitting[row]], n[fitting], apart, similarity)
        near |= near.T
        np.fill_diagonal(near, False)
        docs, pivots, direct = [], [], []
        for members in _components(near):
            if few := len(members) <= SHORT_MEMBERS:
                first, second = np.nonzero(np.triu(near[np.ix_(members, members)]))
                first, second = members[first], members[second]
            else:
                first, second = np.full(len(members) - 1, members[0]), members[1:]
            docs.extend(doc_id[second].tolist()), pivots.extend(doc_id[first].tolist()), direct.extend([few] * len(first))
        return pa.table({"doc_id": pa.array(docs, pa.int64()), "pivot": pa.array(pivots, pa.int64()), "direct": pa.array(direct, pa.bool_())})

    return lists.select("key", "doc_id", "n", "bitmap").groupBy("key").applyInArrow(solve, "doc_id long, pivot long, direct boolean")


def _joint_lists(lists: DataFrame) -> DataFrame:
    """``(pivot, key, doc_id, n)``: the lists of a pivot as one, without a key, if they have up to ``TASK_MEMBERS`` together."""
    together = lists.groupBy("pivot", "doc_id").agg(F.lit(1)).groupBy("pivot").agg((F.count(F.lit(1)) <= TASK_MEMBERS).alias("few"))
    key = F.when(~F.col("few"), F.col("key")).alias("key")
    return lists.join(together, "pivot").select("pivot", key, "doc_id", "n").distinct()


def _solve_lists(lists: DataFrame, similarity: int) -> DataFrame:
    """Links that join the similar members of each short list, one per member at most.

    Near copies of a long text share many lists, so lists with the same pivot are solved together
    while one task can compare their members; each difference is then sent once, not for every list.
    """

    def solve(group: pa.Table) -> pa.Table:
        doc_id, n = group["doc_id"].to_numpy(), group["n"].to_numpy()
        sets = [np.frombuffer(d, np.uint64) for d in group["difference"].to_pylist()]
        size = np.array([len(d) for d in sets])
        row = np.repeat(np.arange(len(sets)), size)
        values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        keep = (seen > 1)[column]
        row, column = row[keep], (np.cumsum(seen > 1) - 1)[column[keep]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int((seen > 1).sum()), 1024):
            here = (column >= first) & (column < first + 1024)
            block = np.zeros((len(sets), 1024), np.float32)
            block[row[here], column[here] - first] = 1
            common += block @ block.T
        apart = size[:, None] + size[None, :] - 2 * common.astype(np.int64)
        near = _links(n[:, None], n[None, :], apart, similarity)
        ends: tuple[list, list] = ([], [])
        for members in _components(near):
            first, *others = doc_id[members].tolist()
            ends[0].extend(others), ends[1].extend([first] * len(others))
        return pa.table({"doc_id": pa.array(ends[0], pa.int64()), "pivot": pa.array(ends[1], pa.int64())})

    return lists.groupBy("pivot", "key").applyInArrow(solve, "doc_id long, pivot long")


def _pairs_within(lists: DataFrame, similarity: int) -> DataFrame:
    """The pairs of fitting sizes on lists of at most ``SHORT_MEMBERS``."""
    partner = lists.select("key", F.col("doc_id").alias("pivot"), F.col("n").alias("m"))
    fitting = (100 * F.least("n", "m") >= similarity * F.greatest("n", "m")) & (F.col("doc_id") > F.col("pivot"))
    return lists.select("key", "doc_id", "n").join(partner, "key").where(fitting).select("doc_id", "pivot")


def _open_lists(verified: DataFrame) -> DataFrame:
    """The lists of shared differences that can still link somebody, one row for each member."""
    postings = verified.select(F.explode("keys").alias("key"), "doc_id", "pivot", "n", "linked")
    lists = (
        postings.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min("doc_id").alias("least"),
            F.min("linked").alias("all_linked"),
            F.bit_xor(F.xxhash64("doc_id")).alias("who"),
            F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("who_else"),
        )
        .where((F.col("members") > 1) & ~F.col("all_linked"))
        # Near copies share many differences from many pivots; lists of the same members need solving once.
        .groupBy("members", "who", "who_else")
        .agg(F.min("key").alias("key"), F.min("least").alias("least"))
        .select("key", "members", "least")
    )
    return postings.join(lists, "key").select("key", "members", "least", "doc_id", "pivot", "n")


def _families(edges: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(key, doc_id, members, least, few)`` for all that reach each other through ``edges``; one task can solve a family of few."""
    incidence = edges.select("doc_id", F.col("pivot").alias("key")).unionAll(edges.select("pivot", "pivot").distinct())
    groups = connected_components(incidence.withColumn("label", F.col("doc_id")), "doc_id", "key", "label")
    groups = groups.select("doc_id", F.col("component").alias("key"), F.col("component_size").alias("members"))
    held = groups.join(sizes, "doc_id").groupBy("key").agg((8 * F.sum("n") <= TASK_BYTES).alias("fits"))
    few = (F.col("members") <= TASK_MEMBERS) & F.col("fits")
    return groups.join(held, "key").select("key", "doc_id", "members", F.col("key").alias("least"), few.alias("few"))


def _family_links(families: DataFrame, similarity: int, work: str) -> list[DataFrame]:
    """Links ``(doc_id, pivot)`` that join the similar members of every family; the sets are its first differences."""
    families = families.withColumnRenamed("shingles", "difference").withColumn("n", (F.length("difference") / 8).cast("long"))
    few = families.where("few").withColumn("pivot", F.col("key"))
    links = [materialize(_solve_lists(few, similarity), f"{work}/links")]
    long = families.where("not few")
    for level in count():
        if long.isEmpty():
            return links
        members = materialize(_from_pivot(long, similarity), f"{work}/members-{level}")
        verified = materialize(_meet_hub(members, similarity), f"{work}/verified-{level}")
        links.append(verified.where("linked").select("doc_id", F.col("hub").alias("pivot")))
        lists = materialize(_open_lists(verified), f"{work}/lists-{level}")
        differences, same = verified.select("doc_id", "pivot", "n", "difference"), ["doc_id", "pivot", "n"]
        some = _joint_lists(lists.where(F.col("members") <= TASK_MEMBERS)).join(differences, same)
        links.append(materialize(_solve_lists(some, similarity), f"{work}/links-{level}"))
        long = lists.where(F.col("members") > TASK_MEMBERS).join(differences, same).drop("pivot")


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable through links.  Null and
    empty texts have no shingles and stand alone; a text shorter than a window is
    one shingle.  Rows without ``doc_id`` belong to their text's group but cannot
    name it; rows that share a ``doc_id`` are taken as one document's versions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = run_dir(spark, "jaccard-join")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    described = materialize(_describe(rows, words, similarity), f"{work}/described")
    same_set = ["n_shingles", "sum", "fold"]
    classes = (
        described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy(same_set)
        .agg(F.min("doc_id").alias("first_doc"), *[F.first(c).alias(c) for c in ("merged", "bitmap")])
    )
    bitmaps = classes.select(F.col("first_doc").alias("doc_id"), F.col("n_shingles").alias("n"), "bitmap")
    listed = materialize(_shared_lists(classes), f"{work}/listed")
    # Copies of a passage share many lists with the same members; one of them is enough.
    once = listed.groupBy("members", "who", "who_else", "pivot").agg(F.min("key").alias("key")).select("key")
    merged = listed.join(once, "key").drop("who", "who_else").join(bitmaps.drop("bitmap"), "doc_id")
    merged = materialize(merged, f"{work}/merged")
    short = merged.where(F.col("members") <= SHORT_MEMBERS)
    direct = _possible_pairs(_pairs_within(short, similarity).distinct(), bitmaps, similarity)
    some = merged.where((F.col("members") > SHORT_MEMBERS) & (F.col("members") <= TASK_MEMBERS))
    on_lists = materialize(_possible_on_lists(some.join(bitmaps.drop("n"), "doc_id"), similarity), f"{work}/on-lists")
    on_long = merged.where((F.col("members") > TASK_MEMBERS) & (F.col("doc_id") > F.col("pivot")))
    edges = on_lists.where("not direct").select("doc_id", "pivot").unionAll(on_long.select("doc_id", "pivot")).distinct()
    edges = materialize(edges, f"{work}/edges")
    pairs = direct.unionAll(on_lists.where("direct").select("doc_id", "pivot")).distinct()
    families = None
    if not edges.isEmpty():
        families = materialize(_families(edges, bitmaps.select("doc_id", "n")), f"{work}/families")
        # Families are solved whole, so pairs within one need no comparison of their own.
        mine = families.select("doc_id", F.col("key").alias("mine"))
        its = families.select(F.col("doc_id").alias("pivot"), F.col("key").alias("its"))
        pairs = pairs.join(mine, "doc_id", "left").join(its, "pivot", "left").where("mine is null or its is null or mine != its")
    pairs = materialize(pairs.select("doc_id", "pivot"), f"{work}/pairs")
    members = pairs.select("doc_id").union(pairs.select("pivot"))
    if families is not None:
        members = members.union(families.select("doc_id"))
    sets = materialize(_stored_sets(rows.join(members.distinct(), "doc_id", "left_semi"), words), f"{work}/sets")
    its = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("its"))
    both = pairs.join(sets, "doc_id").join(its, "pivot").select("doc_id", "pivot", "shingles", "its")
    links = [materialize(_verify(both, similarity), f"{work}/linked")]
    if families is not None:
        links += _family_links(families.join(sets, "doc_id"), similarity, work)
    firsts = classes.select(*same_set, "first_doc")
    edges = reduce(DataFrame.unionAll, links)
    if not edges.isEmpty():
        incidence = edges.select("doc_id", F.col("pivot").alias("key")).unionAll(edges.select("pivot", "pivot").distinct())
        groups = connected_components(incidence.withColumn("label", F.col("doc_id")), "doc_id", "key", "label")
        firsts = firsts.join(
            groups.select(F.col("doc_id").alias("first_doc"), F.col("component").alias("group_doc")), "first_doc", "left"
        ).select(*same_set, F.coalesce("group_doc", "first_doc").alias("first_doc"))
    return described.join(firsts, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_doc", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The document with the least ``doc_id`` of every group, with the columns it had."""
    groups = similar_groups(docs, words, similarity)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the group of near copies it belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
