"""Exact Jaccard join of documents on word shingles, with the size-aware heavy-light method.

Two different sets of sizes about ``n`` that are similar enough must share one of the first
``n - ceil(0.75 n) + 1`` shingles in any common order, and two of the first ones if the prefix is
one longer. Small (light) sets are found through all two-element subsets of the longer prefix:
many keys, but hardly ever shared by chance. Large (heavy) sets, whose subsets would be too many,
are found through the inverted lists of single prefix shingles. The size where one gets dearer
than the other is computed from all sizes and from how often small sets share a single shingle.

The prefixes of heavy sets are a twelfth of the set longer than one common shingle needs, so similar
sets have a twelfth of the smaller one in common there. A set that shares less with all others
together is settled before any partner is looked for and before its text is read again.

Only components are asked for, so groups of near copies are not expanded into pairs: documents
with equal sets are one node, every node is first compared with a few nodes that most of its keys
point to, and only nodes that still share three quarters of their elements with other components
are compared further, so neither common passages nor large groups are listed as pairs.

A text without words has an empty set and links with nothing. Rows with the same text or the same
``doc_id`` are rows of their own. Sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import LOWER, SpanHash, mix, sequence_hash, slices, text_buffer, words
from tessera.llm.components import connected_components
from tessera.llm.scratch import Scratch, brief_shuffles
from tessera.sources.tables import load_table

WIDTH = 5
#: Document numbers (16 bytes each) that may be broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Rounds in which sets try partners before pairs are listed, and the partners in each.
HUB_ROUNDS = 2
HUB_ORDERS = 8
#: How often sets are left out that share too little with other components, before pairs are listed.
PRUNING_ROUNDS = 2
#: The sizes up to which sets may be light, and the part of a heavy set that its prefix is longer.
LIGHT_SIZES = (0, 8, 12, 16, 24, 32, 48, 64, 96, 128)
LONGER = 12


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column."""
    raw, offsets = text_buffer(column)
    raw = LOWER[raw]
    starts, ends, row = words(raw, offsets)
    hashes = SpanHash(raw)(starts, ends)
    runs = sequence_hash(hashes, WIDTH)
    first = np.searchsorted(row, np.arange(len(offsets)))
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= WIDTH:
            found = np.sort(runs[a:b - WIDTH + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield sequence_hash(hashes[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0]


def set_id(shingles: np.ndarray) -> np.int64:
    """One number for a set, whatever the order of its elements."""
    return mix(np.array([mix(shingles ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0]


def needed(n: int) -> int:
    """How many elements a set of size ``n`` must share with any similar one: 0.75 n, rounded up."""
    return (3 * n + 3) // 4


def prefix(n: int) -> int:
    """How many single elements of a set of size ``n`` are keys."""
    return n - needed(n) + 1 + n // LONGER


def keys(ordered: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set, in the common order, meets every similar, different set.

    With every key comes its reach: how many elements the set can share with another one if no
    element before those of the key is shared. Keys of two elements are odd, single ones even.
    """
    n = len(ordered)
    if n < 3:  # such sets are similar to equal ones only
        return ordered[:0], np.zeros(0, np.int32)
    single = ordered[:prefix(n)] & ~np.uint64(1)
    reach = (n - np.arange(len(single))).astype(np.int32)
    if n > boundary:
        return single, reach
    longer = ordered[:n - needed(n) + 2]
    i, j = np.triu_indices(len(longer), 1)
    subsets = mix(longer[i] * np.uint64(3) + longer[j] * np.uint64(5)) | np.uint64(1)
    far = (n + 1 - j).astype(np.int32)
    # a light set near the boundary may be similar to a heavy one
    return (np.concatenate([subsets, single]), np.concatenate([far, reach])) if 4 * n > 3 * boundary else (subsets, far)


def more_keys(n: str, m: str) -> str:
    """SQL: how many keys beyond one sets of sizes ``n`` and ``m`` must share to be looked at.

    Similar sets share at least ``a = 3 (n + m) / 7`` elements, so for any ``l`` they share ``l``
    elements with a reach of ``a - l + 1`` or more in both. A larger ``l`` rules out sets that
    have a single phrase in common, a smaller one those that only share a long passage.
    """
    return f"(((3 * ({n} + {m}) + 6) div 7 - (3 * greatest({n}, {m}) + 3) div 4) div 4 + least({n}, {m}) div {LONGER})"


def may_meet(n: str, r: str, m: str, q: str) -> str:
    """SQL: whether a key with reaches ``r`` and ``q`` counts for sets of sizes ``n`` and ``m``."""
    return (f"4 * {n} >= 3 * {m} and 4 * {m} >= 3 * {n} and "
            f"least({r}, {q}) >= (3 * ({n} + {m}) + 6) div 7 - {more_keys(n, m)}")


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n, s`` (size and number of the set) of every document, and ``single``.

    That has the single keys of sets which may be light, and is NULL for larger ones.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1)))
            n, s = np.array([(len(x), set_id(x)) for x in sets], np.int64).reshape(-1, 2).T
            single = [x[:prefix(len(x))].view(np.int64) if 3 <= len(x) <= LIGHT_SIZES[-1] else None for x in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(s), pa.array(single, pa.list_(pa.int64()))],
                                             names=["doc_id", "n", "s", "single"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, s long, single array<long>")


def _shared_part(sets: DataFrame) -> float:
    """Which part of the single keys of all sets that may be light belongs to two sets or more."""
    small = sets.where("single is not null").dropDuplicates(["s"])
    found = small.select(F.explode("single").alias("t")).groupBy("t").count()
    with brief_shuffles(sets.sparkSession):
        return found.agg(F.try_divide(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.sum("count"))).first()[0] or 0.0


def boundary_size(sizes: list[tuple[int, int]], shared: float) -> int:
    """The largest light size: the one with the least total of keys and expected comparisons.

    ``sizes`` lists how many sets have each size; ``shared`` is the part of single shingles that
    other sets have too. Such a key is looked at again, which costs about as much as ten keys.
    """
    def cost(boundary: int) -> float:
        total = 0.0
        for n, count in sizes:
            p = n - needed(n) + 2
            if n <= boundary:
                total += count * p * (p - 1) / 2
            if 4 * n > 3 * boundary:
                total += count * prefix(n) * (1 + 10 * shared)
        return total
    return min(LIGHT_SIZES, key=cost)


def meeting_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``key, s, n, r, far`` rows sorted by key, ``far`` and set, those that can make a pair.

    ``far`` marks sets that a key can only link with smaller ones, so keys with no other rows go,
    and so do keys of a single set. Nothing is held but the last row and the first of its key.
    """
    last: tuple | None = None  # the last row, and the set and mark of the first row of its key
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if last:
            rows = [np.concatenate([[x], y]).astype(y.dtype) for x, y in zip(last, rows, strict=False)]
        key, s, n, r, far = rows
        start = np.concatenate([[True], key[1:] != key[:-1]])
        head = np.maximum.accumulate(np.where(start, np.arange(len(key)), 0))
        first, idle = s[head], far[head]
        if last:
            same = key == last[0]
            first[same], idle[same] = last[5], last[6]
        keep = (s != first) & ~idle
        keep[1:] &= start[1:] | (s[1:] != s[:-1])
        if last:
            keep[0] = False  # sent before, unless it is the first set
        keep[:-1] |= (s[:-1] == first[:-1]) & keep[1:] & ~start[1:]  # the first set, once another follows
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, s, n, r)], names=["key", "s", "n", "r"])
        last = key[-1], s[-1], n[-1], r[-1], far[-1], first[-1], idle[-1]


def _shared_keys(docs: DataFrame, boundary: int) -> DataFrame:
    """``key, s, n, r`` (size and reach) of every key that sets which may be similar have."""
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column="text"):
            seen = {int(set_id(x)): x for x in shingle_sets(batch.column(0))}
            found = [keys(x, boundary) for x in seen.values()]
            times = [len(x) for x, _ in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([x for x, _ in found]).view(np.int64)),
                pa.array(np.repeat(np.fromiter(seen, np.int64, len(seen)), times)),
                pa.array(np.repeat(np.array([len(x) for x in seen.values()], np.int32), times)),
                pa.array(np.concatenate([x for _, x in found]))], names=["key", "s", "n", "r"])

    rows = docs.select("text").mapInArrow(emit, "key long, s long, n int, r int")
    return rows.repartition("key").withColumn("far", ~F.expr(may_meet("n", "r", "n", "r"))).sortWithinPartitions(
        "key", "far", "s").mapInArrow(meeting_sets, "key long, s long, n int, r int")


def _shingles(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``s, shingles`` of the wanted ``s, doc_id``, a set and a document that has it."""
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [x.view(np.int64) for x in shingle_sets(batch.column(1))]
            right = pa.array([set_id(x.view(np.uint64)) == s for x, s in zip(sets, batch.column(0).to_numpy(), strict=True)], pa.bool_())
            ends = np.cumsum([0, *(len(x) for x in sets)]).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["s", "shingles"]).filter(right)

    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("s", "text")
    return texts.mapInArrow(run, "s long, shingles array<long>").dropDuplicates(["s"])


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, boundary: int) -> DataFrame:
    """The ``a, b`` pairs of similar sets, from pairs with the number ``c`` of keys they share.

    Large sets that share too few keys are not similar, and their texts are not read.
    """
    tables = Scratch(docs.sparkSession)
    sized = pairs.join(nodes.toDF("a", "doc_a", "n"), "a").join(nodes.toDF("b", "doc_b", "m"), "b")
    close = tables.save(sized.where(f"greatest(n, m) <= {boundary} or c > {more_keys('n', 'm')}").select(
        "a", "b", "doc_a", "doc_b"))
    if not close.take(1):
        return tables.finish(close.select("a", "b"))
    wanted = tables.save(close.select(F.col("a").alias("s"), F.col("doc_a").alias("doc_id")).union(close.select("b", "doc_b")).distinct())
    sets = tables.save(_shingles(wanted, docs))
    both = close.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return tables.finish(both.where(100 * common >= 75 * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _candidates(apart: DataFrame, turn: int) -> DataFrame:
    """``a, b, c``: for every set a few partners from other components, and their common keys.

    The first turn takes the partner that has most keys in common with others, the later ones one
    partner for each of some random orders of all sets: where a share of a group is similar to any
    one member, all but a vanishing part finds a link. The pairs grow with the sets, not with
    the square of a group.
    """
    orders = [F.col("t")] if turn == 0 else [F.xxhash64("s", F.lit(turn), F.lit(k)) for k in range(HUB_ORDERS)]
    firsts = [F.max(F.struct(o.alias("t"), "s", "c", "n", "r")) for o in orders]
    hubs = apart.where(may_meet("n", "r", "n", "r")).groupBy("key").agg(F.array(*firsts).alias("hubs"))
    votes = apart.join(hubs, "key").select("s", "c", "n", "r", F.posexplode("hubs").alias("turn", "hub"))
    votes = votes.where("c <> hub.c").where(may_meet("n", "r", "hub.n", "hub.r"))
    counted = votes.groupBy("s", "turn", F.col("hub.s").alias("hub")).count()
    best = counted.groupBy("s", "turn").agg(F.max(F.struct("count", "hub")).alias("v"))
    return best.groupBy(F.least("s", "v.hub").alias("a"), F.greatest("s", "v.hub").alias("b")).agg(F.max("v.count").alias("c"))


def _promising(shared: DataFrame, boundary: int) -> DataFrame:
    """The keys of those sets that have enough of them for a link, with their number ``t``.

    A partner of a set of size ``n`` has at least ``0.75 n`` elements, and both have more than a
    twelfth of these as common keys, unless they are light.
    """
    counted = shared.groupBy("s").agg(F.count("*").alias("t"), F.first("n").alias("n"))
    enough = counted.where(f"n <= {boundary} or t > (3 * n + 3) div 4 div {LONGER}")
    return shared.join(enough.select("s", "t"), "s")


def _apart(shared: DataFrame, labels: DataFrame, boundary: int) -> DataFrame:
    """``key, s, n, r, t, c`` of the keys that sets of different components ``c`` have."""
    placed = shared.drop("c").join(labels, F.col("s") == F.col("node"), "left").select(
        "key", "s", "n", "r", F.coalesce("label", "s").alias("c"))
    mixed = placed.groupBy("key").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo <> hi").select("key")
    return _promising(placed.join(mixed, "key"), boundary)


def _last_links(apart: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``a, b`` pairs of similar sets among all that still share keys with other components.

    A set can only be similar to one of another component through elements that both components
    have. So all other elements are dropped, and with them every set that has less than three
    quarters left: those that share no more than a passage, and near copies with too many changes of
    their own. What is left is ordered by its exact frequency, rarest first, and two sets are
    compared only where the first element they share leaves enough others for a link.
    """
    tables = Scratch(docs.sparkSession)
    places = apart.select("s", "c").distinct().join(nodes, "s").select("s", "c", "n", F.col("first").alias("doc_id"))
    places = tables.save(places)
    left = places.join(_shingles(places.select("s", "doc_id"), docs), "s").select("s", "c", "n", F.col("shingles").alias("x"))
    for _ in range(PRUNING_ROUNDS):  # a set that goes may have been the only one to share an element
        rows = tables.save(left).select("s", "c", "n", F.explode("x").alias("t"))
        shared = rows.groupBy("t").agg(F.count("*").alias("f"), F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo <> hi")
        ordered = F.sort_array(F.collect_list(F.struct("f", "t"))).getField("t")
        left = rows.join(shared.select("t", "f"), "t").groupBy("s", "c", "n").agg(ordered.alias("x")).where("4 * size(x) >= 3 * n")
    left = tables.save(left)
    first = left.select("s", "c", "n", F.posexplode(F.expr("slice(x, 1, size(x) - (3 * n + 3) div 4 + 1)")).alias("i", "t"), F.size("x").alias("v"))
    first = tables.save(first.select("t", "s", "n", F.expr("v - i").alias("r"), F.expr("v / n").alias("whole"), "c"))

    def similar(pairs: DataFrame) -> DataFrame:
        near = pairs.where("c <> d and 4 * n >= 3 * m and 4 * m >= 3 * n and 7 * least(r, q) >= 3 * (n + m)")
        near = tables.save(near.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
            F.min(F.least("c", "d")).alias("c"), F.max(F.greatest("c", "d")).alias("d")))
        both = near.join(left.select(F.col("s").alias("a"), "n", "x"), "a").join(
            left.select(F.col("s").alias("b"), F.col("n").alias("m"), F.col("x").alias("y")), "b")
        return tables.save(both.where("7 * size(array_intersect(x, y)) >= 3 * (n + m)").select("a", "b", "c", "d"))

    # First every set is compared with one set for each of its elements: the one with the least of its
    # own, to which most near copies are similar, then any one. Pairs are listed for what that leaves apart.
    links = None
    for turn in range(HUB_ROUNDS):
        order = F.struct("whole", "s") if turn == 0 else F.struct(F.xxhash64("s", F.lit(turn)), "s")
        hubs = first.groupBy("t").agg(F.max_by(F.struct(F.col("s").alias("b"), F.col("n").alias("m"), F.col("r").alias("q"), F.col("c").alias("d")), order).alias("hub"))
        found = similar(first.join(hubs, "t").select(F.col("s").alias("a"), "n", "r", "c", "hub.*"))
        links = links.union(found) if links is not None else found
        if not found.take(1):
            break
        joined = connected_components(found.select(F.col("c").alias("a"), F.col("d").alias("b")))
        first = first.join(joined, F.col("c") == F.col("node"), "left").withColumn("c", F.coalesce("label", "c")).drop("node", "label")
        mixed = first.groupBy("t").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo <> hi").select("t")
        first = tables.save(first.join(mixed, "t"))
    sides = first.select("t", "s", "n", "r", "c")
    found = similar(sides.toDF("t", "a", "n", "r", "c").join(sides.toDF("t", "b", "m", "q", "d"), "t").where("c < d"))
    return tables.finish(links.union(found).select("a", "b"))


def components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    spark = docs.sparkSession
    tables = Scratch(spark)
    sets = tables.save(_sets(docs))
    every = sets.drop("single")
    nodes = tables.save(every.where("n > 0").groupBy("s").agg(F.min("doc_id").alias("first"), F.first("n").alias("n")))
    sizes = [tuple(r) for r in nodes.groupBy("n").count().collect()]
    boundary = boundary_size(sizes, _shared_part(sets))
    shared_keys = tables.save(_shared_keys(docs, boundary))

    # In the first round each set tries the set that shares most of its keys with others. In a group
    # of near copies that is one with few changes of its own, which most others are similar to. The
    # next round tries random partners. So large groups are joined before any pairs are listed.
    apart = tables.save(_promising(shared_keys, boundary).withColumn("c", F.col("s")))
    links = labels = None
    for turn in range(HUB_ROUNDS):
        found = _linked(_candidates(apart, turn), nodes, docs, boundary)
        links = links.union(found) if links is not None else found
        if not found.take(1):
            break
        labels = connected_components(links)
        apart = tables.save(_apart(apart, labels, boundary))

    # Every pair that may be similar and is not yet connected is compared, so no link is lost.
    found = _last_links(apart, nodes, docs)
    if labels is None or found.take(1):
        labels = connected_components(links.union(found))

    firsts = labels.join(nodes, labels.node == nodes.s).groupBy("label").agg(F.min("first").alias("component"))
    of = labels.join(firsts, "label").select(F.col("node").alias("s"), "component")
    of = nodes.join(of, "s", "left").select("s", F.coalesce("component", "first").alias("component"))
    return tables.finish(every.join(of, "s", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document of ``documents``."""
    return components(load_table(spark, data_dir, "documents"))
