"""Near-duplicate documents: an exact Jaccard join on word shingles that skips by set relations.

Documents are sets of shingles. Sets with a similarity of 3/4 share a shingle among the first
quarter of each, in any fixed order, so only that prefix enters the index. Frequent shingles
come last in the order. Two relations between sets save most of the remaining work:

- Index lists are sorted by size and cut where neighbours are too far apart to match. Within a
  part, the shingle's positions rule out single pairs.
- Sets in one list are mostly copies of each other. All are compared with one pivot first.
  Those that match it have their answer, as only groups are wanted; for the others, their
  overlaps with the pivot bound their overlap with each other, and only pairs that this
  leaves open are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm.components import connected_components, shrink_components
from vatstream.llm.staging import in_bitmap, keep_batches_small, membership_bitmap, stage
from vatstream.llm.text import SPACED, Words, mix, shingles, text_blocks
from vatstream.session import read_table

SHINGLE = 5
FREQUENT = 32  # documents; shingles in more come last in the order
PIVOT_ROUNDS = 3
FLUSH = 2_000_000  # shingles that a task holds before it passes them on
BUCKET_ENTRIES = 2_000_000


def shingle_sets(block: Words) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; one for a text of fewer words."""
    words = block.hashes()
    grams = shingles(words, SHINGLE)
    for first, end in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
        if end - first >= SHINGLE:
            found = np.sort(grams[first:end - SHINGLE + 1])
            fresh = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            yield found[fresh]
        else:
            yield shingles(words[first:end], end - first) if end > first else words[:0]


def _set_key(found: np.ndarray) -> int:
    """One hash for a whole set; equal sets have equal keys."""
    total = np.array([found.sum(dtype=np.uint64), len(found)], dtype=np.uint64)
    return int(mix(total[:1] + mix(total[1:] + np.bitwise_xor.reduce(found)))[0])


def _signed(keys: list[int] | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(keys, dtype=np.uint64).view(np.int64))


def _deltas(values: np.ndarray) -> bytes:
    """Sorted 32-bit values as differences, byte plane by byte plane, which compress well."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _values(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(planes).view(np.uint32).ravel(), dtype=np.uint32)


def _split(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket (highest bits) and the next 32 bits of each hash."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64), (hashes >> np.uint64(32 - bits)).astype(np.uint32)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and the set's key (null for a text without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for _, _, block in text_blocks(batch["text"], SPACED):
                for found in shingle_sets(block):
                    sizes.append(len(found))
                    keys.append(_set_key(found) if len(found) else 0)
            keys = pa.array(np.array(keys, dtype=np.uint64).view(np.int64), mask=np.array(sizes, dtype=int) == 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), keys],
                                             ["doc_id", "n_shingles", "set_key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long")


def frequent_shingles(docs: DataFrame, bits: int) -> DataFrame:
    """Shingles (their highest bits) that more than FREQUENT documents hold, counted over all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, block in text_blocks(batch["text"], SPACED):
                for found in shingle_sets(block):
                    held.append(found)
                    size += len(found)
                if size >= FLUSH:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held) >> np.uint64(32 - bits), return_counts=True)
        bucket, rest = (grams >> np.uint64(32)).astype(np.int64), grams.astype(np.uint32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = list(zip(cuts, [*cuts[1:], len(grams)]))
        n = np.minimum(n, 255).astype(np.uint8)  # enough to tell whether it is frequent
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts]), pa.array([_deltas(rest[a:b]) for a, b in parts], pa.binary()),
             pa.array([n[a:b].tobytes() for a, b in parts], pa.binary())], ["bucket", "grams", "n"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = [], []
        for batch in batches:
            grams += map(_values, batch["grams"].to_pylist())
            n += [np.frombuffer(x, dtype=np.uint8) for x in batch["n"].to_pylist()]
        grams, n = np.concatenate(grams), np.concatenate(n)
        order = np.argsort(grams, kind="stable")
        grams, n = grams[order], n[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        often = np.add.reduceat(n.astype(np.int64), starts) > FREQUENT
        bucket = np.uint64(key[0].as_py()) << np.uint64(64 - bits)
        yield pa.RecordBatch.from_arrays(
            [_signed(bucket | (grams[starts][often].astype(np.uint64) << np.uint64(32 - bits)))], ["shingle"])

    return (docs.select("text").mapInArrow(count, "bucket long, grams binary, n binary")
            .groupBy("bucket").applyInArrow(merge, "shingle long"))


def index_lists(docs: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """The inverted lists of prefix shingles that several different sets have.

    One row per entry: list, node (set key), n (set size), pos (the shingle's position in the
    set's order). Entries of a list are split where sizes are too far apart to match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    fields = ["bucket", "grams", "doc", "pos", "keys", "sizes"]

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()
        for batch in batches:
            for _, _, block in text_blocks(batch["text"], SPACED):
                for found in shingle_sets(block):
                    if not len(found) or (key := _set_key(found)) in seen:
                        continue
                    seen.add(key)
                    often = in_bitmap(shared.value, found)
                    first = len(found) - (3 * len(found) + 3) // 4 + 1
                    rare = found[~often][:first]
                    held.append((key, len(found), np.append(rare, found[often][:first - len(rare)])))
                    size += first
                if size >= FLUSH // 4:
                    yield by_bucket(held)
                    held, size, seen = [], 0, set()
        if held:
            yield by_bucket(held)

    def by_bucket(held: list[tuple]) -> pa.RecordBatch:
        counts = np.array([len(p) for _, _, p in held])
        bucket, rest = _split(np.concatenate([p for _, _, p in held]), bits)
        doc = np.repeat(np.arange(len(held), dtype=np.uint32), counts)
        pos = np.minimum(np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts), 65535).astype(np.uint16)
        order = np.lexsort((rest, bucket))
        bucket, rest, doc, pos = bucket[order], rest[order], doc[order], pos[order]
        keys = np.array([k for k, _, _ in held], dtype=np.uint64)
        sizes = np.array([n for _, n, _ in held], dtype=np.uint32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = []
        for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
            own, at = np.unique(doc[a:b], return_inverse=True)
            rows.append((int(bucket[a]), _deltas(rest[a:b]), at.astype(np.uint32).tobytes(), pos[a:b].tobytes(),
                         keys[own].tobytes(), sizes[own].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], fields)

    def lists(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for _, grams, doc, pos, keys, sizes in zip(*(batch[c].to_pylist() for c in fields)):
                at = np.frombuffer(doc, dtype=np.uint32)
                parts.append((_values(grams), np.frombuffer(keys, dtype=np.uint64)[at],
                              np.frombuffer(sizes, dtype=np.uint32)[at], np.frombuffer(pos, dtype=np.uint16)))
        gram, node, n, pos = (np.concatenate(c) for c in zip(*parts))
        parts.clear()
        _, at, count = np.unique(gram, return_inverse=True, return_counts=True)
        several = count[at] > 1
        gram, node, n, pos = gram[several], node[several], n[several].astype(np.int64), pos[several].astype(np.int64)
        order = np.lexsort((node, n, gram))
        gram, node, n, pos = gram[order], node[order], n[order], pos[order]
        other = np.append(True, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1]))[:len(gram)]
        gram, node, n, pos = gram[other], node[other], n[other], pos[other]
        # Sorted by size, a gap too wide for its neighbours is too wide for all across it.
        new = np.append(True, (gram[1:] != gram[:-1]) | (4 * n[:-1] < 3 * n[1:]))[:len(gram)]
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(gram)))
        # What follows the shingle in the shorter rest bounds the overlap of a list of two.
        two = start[size == 2]
        possible = 7 * np.minimum(n[two] - pos[two], n[two + 1] - pos[two + 1]) >= 3 * (n[two] + n[two + 1])
        kept = size > 1
        kept[size == 2] = possible
        rows = np.repeat(kept, size)
        name = np.repeat(np.arange(len(start)), size) | (key[0].as_py() << 40)
        yield pa.RecordBatch.from_arrays([pa.array(name[rows]), _signed(node[rows]), pa.array(n[rows]),
                                          pa.array(pos[rows])], ["list", "node", "n", "pos"])

    kinds = "bucket long, grams binary, doc binary, pos binary, keys binary, sizes binary"
    return (docs.select("text").mapInArrow(prefixes, kinds)
            .groupBy("bucket").applyInArrow(lists, "list long, node long, n long, pos long"))


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of the sets in `nodes`, each once."""
    shared = docs.sparkSession.sparkContext.broadcast(membership_bitmap(nodes, F.col("node")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, block in text_blocks(batch["text"], SPACED):
                sets = [s for s in shingle_sets(block) if len(s)]
                keys = np.array([_set_key(s) for s in sets], dtype=np.uint64)
                at = [i for i in np.flatnonzero(in_bitmap(shared.value, keys)) if keys[i] not in seen]
                seen.update(keys[at])
                yield pa.RecordBatch.from_arrays(
                    [_signed(keys[at]), pa.array([sets[i].tobytes() for i in at], pa.binary())], ["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _possible(a: str, b: str) -> Column:
    """Whether sizes and positions of two list entries allow a similarity of 3/4."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.pos"), F.col(f"{b}.n") - F.col(f"{b}.pos"))
    return 7 * rest >= 3 * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.node", f"{b}.node").alias("a"), F.greatest(f"{a}.node", f"{b}.node").alias("b")]


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The overlap of every pair of sets and whether they are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap, linked = [], []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = np.sort(np.concatenate([x, y]))
                same = int((both[1:] == both[:-1]).sum())
                overlap.append(same)
                linked.append(7 * same >= 3 * (len(x) + len(y)))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(overlap, pa.int64()),
                                              pa.array(linked, pa.bool_())], ["a", "b", "overlap", "linked"])

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(run, "a long, b long, overlap long, linked boolean"))


def _open_entries(entries: DataFrame, links: DataFrame) -> DataFrame:
    """List entries with what is known of their component, of lists that may hold more than one."""
    component = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    entries = stage(entries.drop("component").join(component, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "list-components")
    several = (entries.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("list"))
    return stage(entries.join(several, "list", "left_semi"), "open-entries")


def similar_sets(docs: DataFrame, shingle_count: int) -> DataFrame:
    """Links between different sets, enough to connect all that similarity connects."""
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingle_count // BUCKET_ENTRIES)
    bits = (parts - 1).bit_length()
    frequent = membership_bitmap(stage(frequent_shingles(docs, bits), "frequent-shingles"), F.col("shingle"))
    entries = stage(index_lists(docs, frequent, bits), "index-lists")
    sets = stage(_sets_of(docs, entries.select("node")), "shingle-sets")
    done = typical = None
    links = spark.createDataFrame([], "a long, b long")
    entries = entries.withColumn("component", F.col("node"))
    for turn in range(PIVOT_ROUNDS):
        # Shingles that few documents hold come first, so the set that reaches the list's shingle
        # first has the least of its own: it is the text that the others are copies of, or closest
        # to it. Later rounds take any set. The same few sets become pivots of many lists, so
        # pairs repeat and are compared once.
        choice = F.xxhash64(F.lit(turn), "node")
        pivot = stage(entries.groupBy("list").agg(F.min_by(
            F.struct("node", "n", "pos", "component"),
            F.struct("pos", choice) if turn == 0 else choice).alias("pivot")), "pivots")
        typical = typical or pivot
        pairs = (entries.select("list", F.struct("node", "n", "pos", "component").alias("entry")).join(pivot, "list")
                 .filter("entry.component <> pivot.component").filter(_possible("entry", "pivot"))
                 .select(*_pair("entry", "pivot")).distinct())
        pairs = pairs if done is None else pairs.join(done, ["a", "b"], "left_anti")
        found = stage(_compare(pairs, sets), "pivot-overlaps")
        done = found if done is None else done.union(found)
        links = shrink_components(links.union(found.filter("linked").select("a", "b")))
        entries = _open_entries(entries, links)
    return links.union(_remaining_links(entries, typical, done, sets))


def _remaining_links(entries: DataFrame, pivot: DataFrame, done: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that share a list, from all pairs that no bound rules out.

    `pivot` has the set that all of a list were compared with. Where the list's shingle is the
    first that two sets share, they share at most what both share with the pivot, and of the rest
    only what follows that shingle. Other lists hold the pairs for which it isn't the first.
    """
    known = done.select("a", "b", "overlap")
    node = F.struct(*_pair("entry", "pivot"))
    common = F.when(F.col("entry.node") == F.col("pivot.node"), F.col("entry.n")).otherwise(F.col("overlap"))
    one = (entries.select("list", F.struct("node", "n", "pos", "component").alias("entry")).join(pivot, "list")
           .select("list", "entry", "pivot", node.alias("pair")).select("list", "entry", "pivot", "pair.*")
           .join(known, ["a", "b"], "left")
           # What the set shares with the pivot before the list's shingle is among the pivot's first, too.
           .select("list", F.struct("entry.*", common.alias("common"), (
               F.col("entry.n") - F.col("entry.pos") - common + F.least("entry.pos", "pivot.pos")).alias("other")).alias("x")))
    one = stage(one, "pivot-bounds")
    most = F.least("x.common", "y.common") + F.least("x.other", "y.other")
    # least() skips nulls, so a pair is only bounded if both sets were compared with the pivot.
    bounded = F.col("x.common").isNotNull() & F.col("y.common").isNotNull()
    pairs = (one.join(one.withColumnRenamed("x", "y"), "list").filter("x.component < y.component")
             .filter(_possible("x", "y") & (~bounded | (7 * most >= 3 * (F.col("x.n") + F.col("y.n")))))
             .select(*_pair("x", "y")).distinct().join(known, ["a", "b"], "left_anti"))
    return stage(_compare(pairs, sets), "open-overlaps").filter("linked").select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Words are lower-cased (A-Z) and split at white space. A text of fewer than five words is one
    shingle; one without words, or null, is linked with nothing. Returns a row per row of `docs`:
    doc_id, n_shingles and component_id, the smallest doc_id that links lead to. Texts with equal
    sets are one class, compared once, however many there are. A null doc_id never names a group
    that has another. Columns other than doc_id and text are not read.
    """
    keep_batches_small(docs.sparkSession)
    sets = stage(document_sets(docs), "document-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    links = similar_sets(docs, total)
    component = connected_components(links)
    nodes = stage(sets.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
                  .join(component.withColumnRenamed("node", "set_key"), "set_key", "left")
                  .withColumn("component", F.coalesce("component", "set_key")), "set-classes")
    least = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(least, "component").select("set_key", "component_id")
    return (sets.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
