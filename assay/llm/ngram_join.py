"""Exact similarity join of documents on their word shingles, by tries of ordered shingle sets.

Two documents link when the Jaccard similarity of their sets reaches a percentage.  The steps:

1. Equal sets become one.  Shingles with a hash below a fixed bound are counted over all documents;
   a set that holds too many shingles no other set has cannot link, and goes.  Most documents go here.
2. The remaining sets are ordered by how rare their shingles are.  Two sets that link share one of
   their first few, so only sets that meet there, and whose parity sketches do not rule a link out,
   come into the same block.
3. In each block the sets are stored in a trie.  A search walks it once for all sets that begin alike, and
   leaves a branch when what remains of it is too short for a link.

Every bound is exact: no link between different sets is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import choose_rows, stored, with_row_id
from .words import by_bytes, mix, shingle_sets

#: Share of all shingles that step 1 counts.  It must exceed the share in which linked sets may differ.
COUNTED = 0.35
#: Shingles that one trie holds, and sets of a larger block that all of its tries hold.
TRIE_SHINGLES, SHARED_SETS = 2_000_000, 16
#: Sets with a shingle in common up to which their sketches are compared; more go to one block unseen.
COMPARED_SETS = 20_000


# Step 1: sets and their identity


def _sketch(shingles: np.ndarray) -> bytes:
    """One bit for each residue: whether an odd number of shingles has it.

    Each shingle that only one of two sets has changes one bit, so sketches differ in no more bits than
    the sets do in shingles.
    """
    bits = 64 << max(0, int(len(shingles) - 1).bit_length() - 6)
    odd = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def shingle_identities(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per row: doc_id, ``n`` shingles, a 128-bit identity of the set (``k1``, ``k2``) and its counted shingles."""
    bound = np.uint64(int(COUNTED * 2**64))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in by_bytes(batches, 2):
            sizes, keys, counted = [], [], []
            for s in shingle_sets(some.column(2), width):
                sizes.append(len(s))
                keys.append((int(s.sum()), int(mix(s ^ np.uint64(len(s))).sum())))
                counted.append(s[: np.searchsorted(s, bound)])
            k = np.array(keys, np.uint64).view(np.int64).reshape(-1, 2)
            offsets = np.cumsum([0, *map(len, counted)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    some.column(0), some.column(1).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(k[:, 0]), pa.array(k[:, 1]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counted).view(np.int64))),
                ],
                names=["row", "doc_id", "n", "k1", "k2", "counted"],
            )

    schema = "row long, doc_id long, n long, k1 long, k2 long, counted array<long>"
    return with_row_id(docs.select("doc_id", "text"), "row").select("row", "doc_id", "text").mapInArrow(identify, schema)


def _can_link(n: str, alone: str, percent: int) -> str:
    """Whether a set of ``n`` shingles can still link when ``alone`` of them are in no other set."""
    return f"100 * {alone} <= {100 - percent} * {n}"


def linkable_sets(identities: DataFrame, percent: int) -> DataFrame:
    """One row per distinct set that may link: ``row`` of a document that has it, and ``n``."""
    shingles = identities.select("k1", F.explode("counted").alias("shingle"))
    owners = shingles.groupBy("shingle").agg(F.min("k1").alias("k1"), F.max("k1").alias("other"))
    alone = owners.where("k1 = other").groupBy("k1").agg(F.count(F.lit(1)).alias("alone"))
    sets = identities.where("n > 0").groupBy("k1", "k2").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    return sets.join(alone, "k1", "left").where(_can_link("n", "coalesce(alone, 0)", percent)).select("row", "n")


# Step 2: blocks


def ordered_sets(docs: DataFrame, sets: DataFrame, percent: int, width: int = 5) -> DataFrame:
    """The linkable sets with their shared shingles, rarest first: row, n, sketch, ``shingles``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in by_bytes(batches, 1):
            found = list(shingle_sets(some.column(1), width))
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    some.column(0), pa.array([_sketch(s) for s in found], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64))),
                ],
                names=["row", "sketch", "shingles"],
            )

    texts = with_row_id(docs.select("doc_id", "text"), "row").select("row", "text").join(sets.select("row"), "row", "left_semi")
    whole = stored(texts.mapInArrow(read, "row long, sketch binary, shingles array<long>"), "shingle-sets")
    each = whole.select("row", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_sets")).where("n_sets > 1")
    ordered = each.join(shared, "shingle").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("shingles"))
    sized = whole.select("row", "sketch", F.size("shingles").cast("long").alias("n"))
    ordered = sized.join(ordered, "row").where(_can_link("n", "(n - size(shingles))", percent))
    return ordered.withColumn("shingles", F.col("shingles.shingle"))


def _bits_apart(sketches: list[bytes], one: bytes) -> np.ndarray:
    """Least number of shingles in which each sketched set differs from ``one``; the wider of two sketches is folded."""
    out = np.zeros(len(sketches), np.int64)
    widths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        a = np.frombuffer(b"".join(sketches[i] for i in at), np.uint8).reshape(len(at), width)
        b = np.frombuffer(one, np.uint8)
        if width > len(one):
            a = np.bitwise_xor.reduce(a.reshape(len(at), -1, len(one)), axis=1)
        elif width < len(one):
            b = np.bitwise_xor.reduce(b.reshape(-1, width), axis=0)
        out[at] = np.bitwise_count(a ^ b).sum(axis=1)
    return out


def _may_link(rows: list[int], sizes: np.ndarray, sketches: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Edges that connect all sets between which a link is possible: a tree for each such group."""
    left = np.arange(len(rows))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            # |A xor B| = |A| + |B| - 2 |A and B|, and a link needs (100 + percent) |A and B| >= percent (|A| + |B|)
            both = sizes[left] + sizes[one]
            near = (100 + percent) * _bits_apart([sketches[i] for i in left], sketches[one]) <= (100 - percent) * both
            near &= 100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])
            for other in left[near]:
                yield rows[one], rows[other]
            queue += left[near].tolist()
            left = left[~near]


def block_edges(ordered: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between sets, such that any two sets that link are connected."""
    first = F.expr(f"slice(shingles, 1, cast({100 - percent} * n div 100 - (n - size(shingles)) + 1 as int))")
    entries = ordered.select("row", "n", "sketch", F.explode(first).alias("shingle"))
    groups = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("met"), F.min("row").alias("hub")).where("met > 1")
    entries = entries.join(groups, "shingle")
    unseen = entries.where(F.col("met") > COMPARED_SETS).select(F.col("row").alias("a"), F.col("hub").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        held: list[tuple] = []

        def edges(group: list[tuple]) -> None:
            _, rows, sizes, sketches = zip(*group)
            if len(group) == 2 and (rows in seen or rows[::-1] in seen):
                return
            seen.update(_may_link(rows, np.array(sizes), sketches, percent))

        def flush() -> pa.RecordBatch:
            a, b = zip(*seen) if seen else ((), ())
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][0] != entry[0]:
                    edges(held)
                    held = []
                held.append(entry)
            if len(seen) > 100_000:
                yield flush()
        if held:
            edges(held)
        yield flush()

    seen = entries.where(F.col("met") <= COMPARED_SETS).select("shingle", "row", "n", "sketch")
    return seen.repartition("shingle").sortWithinPartitions("shingle", "row").mapInArrow(compare, "a long, b long").union(unseen)


# Step 3: tries


class Trie:
    """Ordered sets that share their beginnings, from which found sets are taken out."""

    class Node:
        __slots__ = ("path", "parent", "children", "sets", "left", "least", "rest")

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        """``sets`` are rising arrays of shared shingles; ``sizes`` count all shingles of each set."""
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())  # as their numbers, which are not negative
        self.home: dict[int, Trie.Node] = {}
        self.sets, self.sizes = sets, sizes
        self.root, nodes = None, []
        stack = [(order, 0, None)]
        while stack:
            members, depth, parent = stack.pop()
            node = Trie.Node()
            low, high = sets[members[0]][depth:], sets[members[-1]][depth:]
            n = min(len(low), len(high))
            differ = np.flatnonzero(low[:n] != high[:n])
            shared = int(differ[0]) if len(differ) else n
            node.path, node.parent, node.children, node.sets = low[:shared], parent, [], []
            node.left, node.least = len(members), int(sizes[members].min())
            depth += shared
            node.rest = max(len(sets[i]) for i in members) - depth
            nodes.append(node)
            if parent:
                parent.children.append(node)
            else:
                self.root = node
            at = 0
            while at < len(members):
                if len(sets[members[at]]) == depth:
                    node.sets.append(members[at])
                    self.home[members[at]] = node
                    at += 1
                    continue
                head, upto = sets[members[at]][depth], at + 1
                while upto < len(members) and sets[members[upto]][depth] == head:
                    upto += 1
                stack.append((members[at:upto], depth, node))
                at = upto

    def take(self, one: int) -> None:
        node = self.home.pop(one)
        node.sets.remove(one)
        while node:
            node.left -= 1
            node = node.parent

    def search(self, one: int, has: np.ndarray, percent: int) -> list[int]:
        """Sets still in the trie that link with ``one``; ``has`` marks the shingles of ``one``."""
        mine, size = self.sets[one], int(self.sizes[one])
        found, stack = [], [(self.root, 0)]
        while stack:
            node, overlap = stack.pop()
            if not node.left:
                continue
            overlap += int(np.count_nonzero(has[node.path]))
            ahead = len(mine) - int(np.searchsorted(mine, node.path[-1], "right")) if len(node.path) else len(mine) - overlap
            if (100 + percent) * (overlap + min(ahead, node.rest)) < percent * (size + node.least):
                continue
            found += [s for s in node.sets if (100 + percent) * overlap >= percent * (size + int(self.sizes[s]))]
            stack += [(c, overlap) for c in node.children]
        return found


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with by links."""
    shingles, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(ranks)
    place = np.empty(len(common), np.int64)
    place[np.argsort(common, kind="stable")] = np.arange(len(common))  # rarest first
    ends = np.cumsum([len(s) for s in sets])
    sets = [np.sort(r) for r in np.split(place[ranks], ends[:-1])]
    trie, root, has = Trie(sets, sizes), np.full(len(sets), -1), np.zeros(len(shingles), bool)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        trie.take(seed)
        while queue and trie.root.left:
            one = queue.pop()
            has[sets[one]] = True
            for other in trie.search(one, has, percent):
                root[other] = seed
                trie.take(other)
                queue.append(other)
            has[sets[one]] = False
    return root


def _links(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Edges (a, b) that connect the linked sets of each group."""

    def link(some: pd.DataFrame) -> pd.DataFrame:
        some = some.drop_duplicates("row")
        rows = some["row"].to_numpy()
        root = link_sets(some["shingles"].tolist(), some["n"].to_numpy(), percent)
        return pd.DataFrame({"a": rows, "b": rows[root]})[root != np.arange(len(rows))]

    return groups.groupBy(*keys).applyInPandas(link, "a long, b long")


def link_blocks(ordered: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """(node, root) for every set that links with another one.

    A block with more shingles than a trie may hold is dealt over several tries that have some sets in
    common.  That mostly connects it.  Sets outside its largest component are then compared with all of
    the block, slice by slice, so that no link is missed.
    """
    sets = stored(ordered.join(blocks, F.col("row") == F.col("node")).select("row", "n", "shingles", F.col("root").alias("block")), "blocks")
    parts = F.ceil(F.sum(F.size("shingles")) / TRIE_SHINGLES).cast("int")
    sizes = sets.groupBy("block").agg(parts.alias("parts"))
    small = sets.join(sizes.where("parts = 1"), "block")
    links = stored(_links(small.select("block", "row", "n", "shingles"), ["block"], percent), "links")
    large = sets.join(sizes.where("parts > 1"), "block").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
    large = stored(large, "large-blocks")
    if large.isEmpty():
        return connected_components(links, "a", "b")

    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    hubs = large.groupBy("block").agg(F.array_sort(F.collect_set(F.when(F.pmod(F.xxhash64("row", F.lit(1)), F.col("parts") * 64) == 0, F.col("row")))).alias("hubs"))
    hubs = hubs.select("block", F.explode(F.slice("hubs", 1, SHARED_SETS)).alias("row"))
    common = large.join(hubs, ["block", "row"], "left_semi").withColumn("part", every)
    columns = ["block", "part", "row", "n", "shingles"]
    first = stored(_links(large.select(columns).union(common.select(columns)), ["block", "part"], percent).union(links), "links")
    roots = connected_components(first, "a", "b")

    member = large.join(roots, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row"))
    counts = member.groupBy("block", "root").agg(F.count(F.lit(1)).alias("members"))
    main = counts.groupBy("block").agg(F.max(F.struct("members", "root")).alias("main")).select("block", F.col("main.root").alias("main"))
    minor = stored(member.join(main, "block").where("root != main").select(*columns, "parts"), "minor-sets")
    slices = minor.withColumnRenamed("part", "slice")
    wide = ["block", "part", "slice", "row", "n", "shingles"]
    against = large.join(minor.select("block", F.col("part").alias("slice")).distinct(), "block").select(wide)
    last = _links(against.union(slices.withColumn("part", every).select(wide)), ["block", "part", "slice"], percent)
    return connected_components(stored(last.union(first), "links"), "a", "b")


def similar_groups(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Connect documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    One row per row of ``docs``: row, doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links lead to, its own included) and ``kept``, true for one row of each component, the first with that doc_id.

    A text with fewer than ``width`` words has its whole word sequence as one shingle.  One without words,
    empty or null, has none, links with nothing and is kept.  Rows with equal sets are linked, repeated rows
    too.  A null doc_id counts as the largest; a component of such rows only has a null component_id.
    ``docs`` is a stored table; columns other than doc_id and text are not read.
    """
    identities = stored(shingle_identities(docs, width), "shingle-identities")
    sets = stored(linkable_sets(identities, percent), "linkable-sets")
    ordered = stored(ordered_sets(docs, sets, percent, width), "ordered-sets")
    blocks = connected_components(block_edges(ordered, percent), "a", "b")
    links = link_blocks(ordered, blocks, percent)

    first = F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order"), "row", "doc_id")).alias("first")
    classes = identities.where("n > 0").groupBy("k1", "k2").agg(F.min("row").alias("set"), first)
    linked = stored(classes.join(links, F.col("set") == F.col("node")).select("set", "root", "first"), "linked-sets")
    joint = linked.groupBy("root").agg(F.min("first").alias("joint"))
    classes = classes.join(linked.join(joint, "root").select("set", "joint"), "set", "left")
    classes = classes.select(F.col("k1").alias("c1"), F.col("k2").alias("c2"), F.coalesce("joint", "first").alias("first"))
    rows = identities.select("row", "doc_id", "n", "k1", "k2")
    full = rows.where("n > 0").join(classes, (F.col("k1") == F.col("c1")) & (F.col("k2") == F.col("c2")))
    full = full.select("row", "doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept"))
    empty = rows.where("n = 0").select("row", "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return full.union(empty)


def drop_similar(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """``docs`` with one row of each group of similar documents, all columns kept; nulls, ties and repeated rows as in ``similar_groups``."""
    return choose_rows(docs, similar_groups(docs, percent, width).where(~F.col("kept")), "left_anti")
