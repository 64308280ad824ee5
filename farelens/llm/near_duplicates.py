"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Equal sets are one class from the
start. Each class has a sketch of 128 minwise hashes. Independent trees then
sort the classes: a node's path chooses which of its sketches' places to
branch by, sometimes two, so that similar classes stay together down some
path while others part. Nodes that are small enough are compared exhaustively by
sketch, and every promising pair is confirmed on the full sets.

Comparing happens in three steps. First each class is paired only with the most
similar one in each node, or in a random block of a large node, which joins large
groups of near copies by few links. Then all promising pairs in small nodes that are
still in different groups are confirmed as well. Last, large nodes that still hold
several groups are compared completely, block against block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.common import BITMAP_BITS, has_bit, set_bits, written
from farelens.llm.components import connected_components
from farelens.llm.shingles import shingle_set
from farelens.sources.tables import read_table

SKETCH = 128
TREES = 8
#: Nodes of at most so many classes are compared exhaustively.
SMALL_NODE = 64
#: Levels below the root.
DEPTH = 8
#: A large node that holds this share of its parent consists of near copies of
#: each other, which no branching parts.
DENSE_SHARE = 0.8
#: One node in so many branches by two places: 1.25 branches on average, the inverse of the similarity 0.8.
SECOND_BRANCH = 4
#: How far below the wanted similarity a sketch's estimate may lie: over 3 standard deviations.
MARGIN = 0.11
SKETCH_CHUNK = 1 << 14
#: Full sets passed on together; they take more memory than their texts.
SETS_AT_ONCE = 500
#: Shingles in a block of a large node, and how many each member counts besides its own.
BLOCK_SHINGLES = 1 << 19
MEMBER_SHINGLES = 1 << 9

MULTIPLIERS = np.random.default_rng(7).integers(0, 2**31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 128 hash functions the smallest hash in the set."""
    low = np.full(SKETCH, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), SKETCH_CHUNK):
        low = np.minimum(low, np.multiply.outer(MULTIPLIERS, short[start : start + SKETCH_CHUNK]).min(axis=1))
    return low


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketched(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, known = [], {}
            for text in batch.column("text"):
                text = text.as_py() or ""
                if text not in known:
                    shingles = shingle_set(text, width)
                    known[text] = (
                        (len(shingles), set_digest(shingles), sketch(shingles).tobytes()) if len(shingles) else (0, None, None)
                    )
                rows.append(known[text])
            if rows:
                added = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
                keys = [batch.column("key"), batch.column("text_hash")]
                yield pa.RecordBatch.from_arrays([*keys, *added], ["key", "text_hash", "n_shingles", "class", "sketch"])

    return run


def tree_nodes(classes: DataFrame) -> DataFrame:
    """`node` and `class`: who is compared with whom, over all trees.

    Large nodes branch on, but for those of near copies and what is left at the
    last level. Members of these have a random `block`, others in each tree;
    in small nodes it is null.
    """

    def child(node: F.Column, branch: int) -> F.Column:
        place = F.pmod(F.xxhash64(node, F.lit(branch)), F.lit(SKETCH)).cast("int")
        return F.xxhash64(node, F.lit(branch), F.substring(F.col("sketch"), place * 4 + 1, F.lit(4)))

    roots = F.explode(F.transform(F.sequence(F.lit(1), F.lit(TREES)), lambda tree: child(F.xxhash64(tree), 0)))
    rows = classes.select("class", roots.alias("node"), F.lit(None).cast("long").alias("parent"))
    sketches, done = classes.select("class", "sketch"), []
    for depth in range(DEPTH + 1):
        shared = written(rows.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "tree-nodes")
        rows = written(rows.join(shared, "node"), "tree-members")
        small = F.col("members") <= SMALL_NODE
        dense = ~small & F.coalesce(F.col("members") >= DENSE_SHARE * F.col("parent"), F.lit(False)) | F.lit(depth == DEPTH) & ~small
        block = F.pmod(F.xxhash64("class", "node"), F.ceil(F.col("members") * 2 / SMALL_NODE))
        done.append(rows.where(small).select("node", "class", F.lit(None).cast("long").alias("block")))
        done.append(rows.where(dense).select("node", "class", block.cast("long").alias("block")))
        rows = rows.where(~small & ~dense)
        if rows.isEmpty():
            break
        second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(SECOND_BRANCH)) == 0
        node = F.col("node")
        branches = F.when(second, F.array(child(node, 1), child(node, 2))).otherwise(F.array(child(node, 1)))
        # Few classes branch on, and only their sketches are needed further down.
        sketches = written(sketches.join(rows.select("class").distinct(), "class"), "branching-sketches")
        rows = rows.join(sketches, "class").select("class", F.explode(branches).alias("node"), F.col("members").alias("parent"))
    return union(done)


def union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def numbered_groups(column: pa.ChunkedArray) -> np.ndarray:
    return np.unique(np.array([g.hex() for g in column.to_pylist()]), return_inverse=True)[1]


def compared(least: float, every_pair: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs within each node whose sketches promise a similarity of `least`:
    each member's best, or every pair of members of different groups. Rows
    come sorted by node."""

    def pairs(table: pa.Table) -> pa.RecordBatch:
        node, members = table["node"].to_numpy(), table["class"].to_pylist()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
        group = numbered_groups(table["group"]) if every_pair else None
        best, partner, found = np.full(len(node), -1.0), np.full(len(node), -1), []
        for apart in range(1, len(node)):
            at = np.flatnonzero(node[:-apart] == node[apart:])
            if not len(at):
                break
            if every_pair:
                at = at[group[at] != group[at + apart]]
            likeness = (sketches[at] == sketches[at + apart]).mean(axis=1)
            at, likeness = at[likeness >= least], likeness[likeness >= least]
            if every_pair:
                found += zip(at.tolist(), (at + apart).tolist())
                continue
            for one, other in ((at, at + apart), (at + apart, at)):
                better = likeness > best[one]
                best[one[better]], partner[one[better]] = likeness[better], other[better]
        if not every_pair:
            found = [(i, p) for i, p in enumerate(partner.tolist()) if p >= 0]
        named = {tuple(sorted((members[i], members[j]))) for i, j in found if members[i] != members[j]}
        columns = [pa.array([pair[side] for pair in named], pa.binary()) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            if not table.num_rows:
                continue
            node = table["node"].to_numpy()
            whole = int(np.searchsorted(node, node[-1]))  # the last node may go on in the next batch
            waiting = table.slice(whole)
            if whole:
                yield pairs(table.slice(0, whole))
        if waiting is not None and waiting.num_rows:
            yield pairs(waiting)

    return run


def full_sets(asked: DataFrame, classes: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """`class` and all its `shingles` for the asked classes.

    A bitmap of each class's first document keeps all others from being moved.
    """
    first = F.xxhash64("first.key", "first.text_hash")
    bits = set_bits(written(classes.join(asked, "class").select(first.alias("document")), "wanted-texts"), F.pmod("document", F.lit(1 << BITMAP_BITS)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = has_bit(bits.value, batch.column("document").to_numpy() & ((1 << BITMAP_BITS) - 1))
            texts = batch.column("text").filter(pa.array(likely))
            for start in range(0, len(texts), SETS_AT_ONCE):
                found = [shingle_set(text.as_py() or "", width) for text in texts.slice(start, SETS_AT_ONCE)]
                columns = [pa.array([made(s) for s in found], pa.binary()) for made in (set_digest, np.ndarray.tobytes)]
                yield pa.RecordBatch.from_arrays(columns, ["class", "shingles"])

    found = documents.select(F.xxhash64("key", "text_hash").alias("document"), "text").mapInArrow(sets, "class binary, shingles binary")
    return written(found.join(asked, "class", "left_semi").dropDuplicates(["class"]), "shingle-sets")


def confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of classes whose full sets reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one, other = (np.frombuffer(s.as_py(), np.uint64) for s in (one, other))
                both = np.sort(np.concatenate([one, other]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    known = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), classes, documents, width)
    side = lambda name: known.select(F.col("class").alias(name), F.col("shingles").alias(f"set_{name}"))
    return written(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a binary, b binary"), "similar-pairs")


def block_pairs(members: DataFrame) -> DataFrame:
    """Members of large nodes dealt to the pairs of blocks they are compared in.

    The largest group of a node has blocks of its own, which are compared only
    with those of the others. Nodes of a single group need no comparing.
    """
    weight = F.sum(F.col("n_shingles") + MEMBER_SHINGLES).alias("weight")
    sizes = members.groupBy("node", "group").agg(weight).groupBy("node").agg(
        F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("weight")
    )
    others = F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_SHINGLES)
    blocks = others + F.ceil(F.col("main.weight") / BLOCK_SHINGLES)
    mixed = sizes.where("weight > main.weight").select("node", F.col("main.group").alias("main"), others.alias("others"), blocks.alias("blocks"))
    in_main, place = F.col("group") == F.col("main"), F.xxhash64("class", "node")
    own = F.when(in_main, F.col("others") + F.pmod(place, F.col("blocks") - F.col("others"))).otherwise(F.pmod(place, F.col("others")))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("others")).otherwise(F.col("blocks")) - 1))
    dealt = members.join(mixed, "node").select("node", "class", "group", own.alias("block"), met.alias("met"))
    pair = F.xxhash64("node", F.least("block", "met"), F.greatest("block", "met"))
    return written(dealt.select(pair.alias("pair"), "class", "group", "block"), "block-pairs")


def joining_links(least: float, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the members of two blocks, or within one, confirmed on the
    full sets: as many as it takes to join all groups that any link joins."""

    def links(table: pa.Table) -> pa.Table:
        members, block, group = table["class"].to_pylist(), table["block"].to_numpy(), numbered_groups(table["group"])
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(places, np.cumsum(sizes)[:-1])
        marked, single, found = np.zeros(len(shingles), bool), block.min() == block.max(), []
        for one, own in enumerate(sets):
            rest = slice(one + 1, None)
            at = one + 1 + np.flatnonzero((group[rest] != group[one]) & (single | (block[rest] != block[one])))
            at = at[(sketches[at] == sketches[one]).mean(axis=1) >= least]
            marked[own] = True
            common = np.array([np.count_nonzero(marked[sets[other]]) for other in at], np.int64)
            marked[own] = False
            for other in at[100 * common >= percent * (sizes[one] + sizes[at] - common)]:
                if group[other] != group[one]:
                    found.append((members[one], members[other]))
                    group[group == group[other]] = group[one]
        return pa.table({name: pa.array([link[side] for link in found], pa.binary()) for side, name in enumerate("ab")})

    return links


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a set similarity of `percent` or more.

    `documents` has `text` and a sortable `key`. Returns a row per document:
    `key`, `n_shingles`, and `group`, the smallest key reachable by links.
    Texts without words are linked with nothing and are their own group.
    Null keys count only where a group has no other. `documents` is read twice.
    """
    keyed = documents.select("key", "text", F.xxhash64("text").alias("text_hash"))
    kind = keyed.schema["key"].dataType.simpleString()
    schema = f"key {kind}, text_hash long, n_shingles long, class binary, sketch binary"
    every = written(keyed.mapInArrow(sketched(width), schema), "document-sketches")
    first = F.min(F.when(F.col("key").isNotNull(), F.struct("key", "text_hash")))
    classes = written(
        every.where("n_shingles > 0").groupBy("class").agg(
            F.coalesce(first, F.min(F.struct("key", "text_hash"))).alias("first"), F.first("sketch").alias("sketch"),
            F.first("n_shingles").alias("n_shingles"),
        ),
        "shingle-classes",
    )
    nodes = written(tree_nodes(classes), "compared-nodes")
    least = percent / 100 - MARGIN

    def grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
        groups = groups.select(F.col("vertex").alias("class"), F.col("component").alias("group"))
        return rows.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))

    def promising(groups: DataFrame | None) -> DataFrame:
        if groups is None:
            compared_in = F.when(F.col("block").isNull(), F.col("node")).otherwise(F.xxhash64("node", "block"))
            rows = nodes.select(compared_in.alias("node"), "class")
        else:
            rows = grouped(nodes.where("block IS NULL").select("node", "class"), groups)
        rows = rows.join(classes.select("class", "sketch"), "class")
        sorted_rows = rows.repartition("node").sortWithinPartitions("node")
        return sorted_rows.mapInArrow(compared(least, groups is not None), "a binary, b binary").distinct()

    tried = written(promising(None), "promising-pairs")
    links = confirmed(tried, classes, keyed, width, percent)
    groups = connected_components(links)
    rest = written(promising(groups).join(tried, ["a", "b"], "left_anti"), "promising-pairs")
    if not rest.isEmpty():
        links = links.union(confirmed(rest, classes, keyed, width, percent))
        groups = connected_components(links)
    large = nodes.where("block IS NOT NULL").select("node", "class").join(classes.select("class", "n_shingles"), "class")
    pairs = block_pairs(written(grouped(large, groups), "large-nodes"))
    if not pairs.isEmpty():
        sets = full_sets(pairs.select("class").distinct(), classes, keyed, width).join(classes.select("class", "sketch"), "class")
        joining = pairs.join(sets, "class").groupBy("pair").applyInArrow(joining_links(least, percent), "a binary, b binary")
        groups = connected_components(links.union(written(joining, "joining-links")))
    named = classes.join(groups.withColumnRenamed("vertex", "class"), "class", "left").select(
        "class", F.coalesce("component", "class").alias("component"), F.col("first.key").alias("key")
    )
    smallest = named.groupBy("component").agg(F.min("key").alias("group"))
    of_class = written(named.select("class", "component").join(smallest, "component").select("class", "group"), "class-groups")
    return every.select("key", "n_shingles", "class").join(of_class, "class", "left").select(
        "key", "n_shingles", F.when(F.col("class").isNull(), F.col("key")).otherwise(F.col("group")).alias("group")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by shingles of 4 words, named
    by its smallest id, which is the one to keep."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("key"), "text")
    groups = near_duplicate_groups(documents, width=4)
    return groups.select(
        F.col("key").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"),
        F.col("key").eqNullSafe(F.col("group")).alias("kept"),
    )
