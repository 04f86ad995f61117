"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Shingles are ordered rare first; linked documents must then share
one of the first few (the prefix), so only documents that share a prefix
shingle are ever compared.

Equal sets are one node from the start, and documents that share a prefix
shingle meet in the group of that shingle's hub, its smallest member.  A group is
cut into blocks of bounded size.  In a first round each block is compared together with
one member that represents the whole group.  Members linked to it are linked to each other
through it, so a second round compares two blocks only if one of them holds members that
are not.  Only a spanning forest of the links found leaves a comparison.  So no group of
copies, however large, is gathered in one task or written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.components import connected_components
from inspectra.llm.shared import bitmap, documents, found, rejoin, stored

#: Slots of the shingle frequency table that orders shingles.
SLOTS = 1 << 20
#: Bits of the bitmaps that name repeated prefix shingles and documents to compare.
BITS = 1 << 26
#: Shingles and documents of one block; two blocks are compared at a time.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 400_000, 600


class ShingleSets:
    """Distinct shingles of some documents, ascending: document ``i`` has ``values[first[i]:first[i + 1]]``."""

    def __init__(self, split: words.Words, size: int):
        grams, first = split.grams(size, short=True)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        self.values, self.owner = grams[new], owner[new]
        self.first = np.searchsorted(self.owner, np.arange(len(first)))
        self.sizes = np.diff(self.first)

    def names(self) -> np.ndarray:
        """One 64-bit name for each set; equal sets have equal names."""
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.mix(self.values + np.uint64(0x5851F42D4C957F2D)))))
        return words.mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64))

    def parities(self) -> pa.Array:
        """A bitmap for each set, of about one bit a shingle: how many shingles fall on each bit, odd or even."""
        bits = 1 << np.maximum(np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64), 6)
        start = np.concatenate(([0], np.cumsum(bits)))
        at = start[self.owner] + (self.values & (bits[self.owner] - 1).astype(np.uint64)).astype(np.int64)
        data = np.packbits((np.bincount(at, minlength=start[-1]) & 1).astype(np.uint8), bitorder="little")
        return pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(data)])


def required(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``size`` must share with any set it links to."""
    return -(-percent * size // 100)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, ShingleSets]]:
    for batch in batches:
        for low, high, split in words.split_column(batch.column(1), words.white_space()):
            yield batch.column(0).slice(low, high - low), ShingleSets(split, size)


def _prefixes(sets: ShingleSets, order: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rare-first prefixes: indices into ``sets.values``, and each one's position."""
    rank = order[(sets.values & np.uint64(SLOTS - 1)).astype(np.int64)]
    sorted_ = np.lexsort((sets.values, rank, sets.owner))
    position = np.arange(len(sorted_)) - sets.first[sets.owner]
    keep = position <= (sets.sizes - required(sets.sizes, percent))[sets.owner]
    return sorted_[keep], position[keep]


def _describe(id_type: str, size: int):
    """Per document: id, set name and size; per partition: how often shingles of each slot repeat."""

    def run(batches):
        slots = np.zeros(SLOTS, np.int64)
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            seen = []
            for low, high, split in words.split_column(batch.column(1), words.white_space()):
                sets = ShingleSets(split, size)
                names = sets.names()
                once = np.zeros(len(names), bool)
                once[np.unique(names, return_index=True)[1]] = True
                seen.append(sets.values[once[sets.owner]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(names.view(np.int64), mask=sets.sizes == 0),
                     pa.array(sets.sizes.astype(np.int64)), sets.parities(), pa.nulls(high - low, pa.int32())],
                    names=["id", "name", "size", "parity", "slot"])
            values, counts = np.unique(np.concatenate(seen) if seen else np.zeros(0, np.uint64), return_counts=True)
            again = counts > 1
            np.add.at(slots, (values[again] & np.uint64(SLOTS - 1)).astype(np.int64), counts[again])
        used = np.flatnonzero(slots)
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), kind), pa.nulls(len(used), pa.int64()), pa.array(slots[used]), pa.nulls(len(used), pa.binary()),
                 pa.array(used.astype(np.int32))], names=["id", "name", "size", "parity", "slot"])

    return run, f"id {id_type}, name long, size long, parity binary, slot int"


def _emit_keys(size: int, order: np.ndarray, percent: int):
    def run(batches):
        for _, sets in _sets(batches, size):
            at, _ = _prefixes(sets, order, percent)
            yield pa.RecordBatch.from_arrays([pa.array(sets.values[at].view(np.int64)), pa.array(sets.names()[sets.owner[at]].view(np.int64))], names=["key", "name"])

    return run


def _emit_postings(size: int, order: np.ndarray, percent: int, repeated: np.ndarray):
    def run(batches):
        for _, sets in _sets(batches, size):
            at, position = _prefixes(sets, order, percent)
            keep = found(repeated, sets.values[at])
            at, position = at[keep], position[keep]
            owner = sets.owner[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.values[at].view(np.int64)), pa.array(sets.names()[owner].view(np.int64)),
                 pa.array(sets.sizes[owner].astype(np.int64)), pa.array(position.astype(np.int64))],
                names=["key", "name", "size", "position"])

    return run


def _emit_sets(size: int, wanted: np.ndarray):
    def run(batches):
        done = np.zeros(0, np.uint64)
        for _, sets in _sets(batches, size):
            names = sets.names()
            new = np.zeros(len(names), bool)
            new[np.unique(names, return_index=True)[1]] = True
            new &= (sets.sizes > 0) & found(wanted, names) & ~np.isin(names, done)
            done = np.concatenate((done, names[new]))
            rows = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[rows].view(np.int64)),
                 pa.array([sets.values[sets.first[i] : sets.first[i + 1]].tobytes() for i in rows], pa.binary())],
                names=["name", "shingles"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets.

    Shingles that few of the sets hold are counted pair by pair, the others
    by a matrix product.
    """
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    count = np.diff(np.append(start, len(values)))
    out = np.zeros((m, m), np.float32)
    few = min(8, m)
    for c in range(2, few + 1):
        rows = owner[start[count == c][:, None] + np.arange(c)]
        for i in range(c):
            for j in range(i + 1, c):
                out += np.bincount(rows[:, i] * m + rows[:, j], minlength=m * m).reshape(m, m)
    out += out.T
    many = np.flatnonzero(count > few)
    step = max(1, 4_000_000 // m)
    for low in range(0, len(many), step):
        part = many[low : low + step]
        column = np.repeat(np.arange(len(part)), count[part])
        row = owner[np.repeat(start[part] - np.concatenate(([0], np.cumsum(count[part])[:-1])), count[part]) + np.arange(len(column))]
        held = np.zeros((m, len(part)), np.float32)
        held[row, column] = 1
        out += held @ held.T
    return out


def may_link(sizes: np.ndarray, parities: list[bytes], percent: int) -> np.ndarray:
    """Pairs of sets that pass the length and the suffix filter.

    The suffix filter bounds from below in how many shingles two sets differ: by at
    least as many as their parity bitmaps differ in bits.  A longer bitmap is folded
    to the length of the shortest.
    """
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    bits = 8 * min(map(len, parities))
    folded = [np.unpackbits(np.frombuffer(x, np.uint8), bitorder="little").reshape(-1, bits).sum(axis=0) & 1 for x in parities]
    signs = 1 - 2 * np.array(folded, np.float32)
    differ = (bits - signs @ signs.T) / 2
    both = small + large
    pairs = (100 * small >= percent * large) & ((100 + percent) * (both - differ) >= 2 * percent * both)
    np.fill_diagonal(pairs, False)
    return pairs


def forest(names: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each linked node to the smallest node it reaches."""
    rows = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(rows, rows)] | np.eye(len(rows), dtype=bool)
    label = np.argsort(np.argsort(names[rows]))
    while len(rows):
        least = np.where(linked, label[None, :], len(rows)).min(axis=1)
        if (least == label).all():
            break
        label = least
    by_rank = np.sort(names[rows])
    return names[rows], by_rank[label] if len(rows) else names[rows]


def _grouped(judge):
    """Run ``judge(key, names, blobs)`` on each comparison; rows come sorted by the comparison's four key columns."""

    def run(batches):
        key, names, blobs = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            for k, name, blob in zip(keys, batch.column(4).to_pylist(), batch.column(5), strict=True):
                if k != key:
                    if len(names) > 1:
                        yield from judge(key, names, blobs)
                    key, names, blobs = k, [], []
                names.append(name)
                blobs.append(blob.as_buffer().to_pybytes())
        if len(names) > 1:
            yield from judge(key, names, blobs)

    return run


def _plausible(percent: int):
    """Members of a comparison that may link to another one; each blob is a set's size and parity bitmap."""

    def judge(key, names, blobs):
        sizes = np.array([int.from_bytes(x[:8], "big") for x in blobs])
        keep = np.flatnonzero(may_link(sizes, [x[8:] for x in blobs], percent).any(axis=1))
        if len(keep):
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([k] * len(keep), t) for k, t in zip(key, (pa.int64(), pa.int32(), pa.int32(), pa.int32()), strict=True)),
                 pa.array(np.array(names, np.int64)[keep])], names=["hub", "step", "low", "high", "name"])

    return _grouped(judge)


def _compare(percent: int):
    """Links within each comparison; each blob is a set's shingles."""

    def judge(key, names, blobs):
        names, at = np.unique(np.array(names, np.int64), return_index=True)
        if len(names) < 2:
            return
        sets = [np.frombuffer(blobs[i], np.uint64) for i in at]
        sizes = np.array([len(s) for s in sets])
        shared = overlaps(sets).astype(np.int64)
        linked = 100 * shared >= percent * (np.add.outer(sizes, sizes) - shared)
        np.fill_diagonal(linked, False)
        a, b = forest(names, linked)
        if len(a):
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0]] * len(a), pa.int64()), pa.array([key[1]] * len(a), pa.int32()), pa.array(a), pa.array(b)], names=["hub", "step", "a", "b"])

    return _grouped(judge)


def _members(postings: DataFrame, percent: int) -> DataFrame:
    """Groups of sets to compare: ``(hub, step, name, size, blocks, chief)``.

    A set belongs to the hubs of its repeated prefix shingles.  Members of a hub
    are cut by size into steps, of which only equal and neighbouring ones can link.
    ``blocks`` says into how many blocks a group has to be cut, and ``chief`` is the member
    that represents it.
    """
    keys = (
        postings.groupBy("key")
        .agg(F.min("name").alias("hub"), F.max("name").alias("last"), F.max("position").alias("deepest"),
             F.max(F.col("size") - F.col("position")).alias("rest"))
        .where("hub < last").drop("last")
    )
    # Positional filter: shingles before and after this one bound what the set can share with any other member.
    reach = F.least("position", "deepest") + F.least(F.col("size") - F.col("position"), F.col("rest"))
    width = max(float(np.log(100 / percent)), 0.001) + 1e-9  # steps may be wider than needed, but not of width 0
    members = (
        rejoin(postings, keys, ["key"]).where(reach * 100 >= F.col("size") * percent)
        .groupBy("hub", "name").agg(F.first("size").alias("size"))
        .withColumn("own", F.floor(F.log("size") / F.lit(width)).cast("int"))
    )
    # Each set is in its own step, and in the one below to meet the sets there.
    members = stored(members.withColumn("step", F.explode(F.array("own", F.col("own") - 1))), "members")
    groups = (
        members.groupBy("hub", "step")
        .agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.min("own").alias("bottom"), F.min("name").alias("chief"))
        .where((F.col("n") > 1) & (F.col("bottom") == F.col("step")))
        .select("hub", "step", _blocks("n", "total").alias("blocks"), "chief")
    )
    return rejoin(members, groups, ["hub", "step"]).select("hub", "step", "name", "size", "blocks", "chief")


def _blocks(n: str, total: str) -> Column:
    """Blocks needed for ``n`` sets of ``total`` shingles."""
    return F.greatest(F.ceil(F.col(n) / BLOCK_DOCUMENTS), F.ceil(F.col(total) / BLOCK_SHINGLES)).cast("int")


def _first_round(members: DataFrame) -> DataFrame:
    """Comparisons ``(hub, step, low, high, name)`` of each block with itself and the member that represents the group."""
    block = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    return members.withColumn("low", F.explode(F.when(F.col("name") == F.col("chief"), everywhere).otherwise(F.array(block)))).select(
        "hub", "step", "low", F.col("low").alias("high"), "name")


def _second_round(members: DataFrame, links: DataFrame) -> DataFrame:
    """Comparisons between blocks that the first round's ``links(hub, step, a, b)`` leave open.

    The representative has the smallest name, so every member linked to it has it as its
    smallest reachable one.  Members without such a link form open blocks, the others closed
    ones; each open block meets all other blocks, and closed blocks don't meet each other.
    """
    cut = members.where("blocks > 1")
    closed = links.select("hub", "step", F.col("a").alias("name"), F.col("b").alias("chief")).distinct().withColumn("linked", F.lit(True))
    cut = cut.join(closed, ["hub", "step", "name", "chief"], "left").withColumn("open", F.col("linked").isNull() & (F.col("name") != F.col("chief")))
    cut = stored(cut.select("hub", "step", "name", "size", "open"), "open-members")
    side = lambda c, is_open: F.sum(F.when(F.col("open") == is_open, c).otherwise(0))
    sizes = (
        cut.groupBy("hub", "step")
        .agg(side(F.lit(1), True).alias("n"), side(F.col("size"), True).alias("total"),
             side(F.lit(1), False).alias("n_closed"), side(F.col("size"), False).alias("total_closed"))
        .where("n > 0").select("hub", "step", _blocks("n", "total").alias("opened"), _blocks("n_closed", "total_closed").alias("closed"))
    )
    spread = F.xxhash64("name")
    block = F.when(F.col("open"), F.pmod(spread, F.col("opened"))).otherwise(F.col("opened") + F.pmod(spread, F.col("closed"))).cast("int")
    last = F.when(F.col("open"), F.col("opened") + F.col("closed")).otherwise(F.col("opened")) - 1
    return (
        rejoin(cut, sizes, ["hub", "step"]).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .where("block <> other")
        .select("hub", "step", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "name")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles)
    and ``component_id`` (the smallest id in the group).  Words are runs without ASCII
    white space, in lower case (A-Z); a text of fewer words than a shingle takes is
    one shingle.  NULL and empty texts have no shingles and only their own id.  Rows
    with a NULL id are grouped like others but never name a group, unless
    it has no other id.  A repeated id is treated row by row.  Other
    columns are ignored.  Sets and shingles are told apart by 64-bit hashes.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    run, schema = _describe(source.schema["id"].dataType.simpleString(), words_per_shingle)
    described = stored(source.mapInArrow(run, schema), "shingle-sets")
    nodes = described.where("slot is null").drop("slot")

    counts = described.where("slot is not null").groupBy("slot").agg(F.sum("size").alias("n")).toArrow()
    order = np.zeros(SLOTS, np.int32)
    order[counts["slot"].to_numpy()] = np.minimum(counts["n"].to_numpy(), 2**31 - 1)

    keys = source.mapInArrow(_emit_keys(words_per_shingle, order, percent), "key long, name long")
    repeated = keys.groupBy("key").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low < high")
    repeated = bitmap(repeated, "key", BITS)
    postings = source.mapInArrow(_emit_postings(words_per_shingle, order, percent, repeated), "key long, name long, size long, position long")
    postings = stored(postings.distinct(), "postings")

    group = ["hub", "step", "low", "high"]
    named = nodes.where("name is not null").groupBy("name").agg(
        F.min("id").alias("least"), F.first(F.concat(F.unhex(F.lpad(F.hex("size"), 16, "0")), "parity")).alias("digest"))
    named = stored(named, "sets")

    def linked(comparisons: DataFrame) -> DataFrame:
        compared = stored(
            comparisons.join(named, "name").select(*group, "name", "digest")
            .repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(_plausible(percent), "hub long, step int, low int, high int, name long"),
            "comparisons")
        wanted = bitmap(compared, "name", BITS)
        sets = source.mapInArrow(_emit_sets(words_per_shingle, wanted), "name long, shingles binary")
        return (
            compared.join(sets, "name").select(*group, "name", "shingles")
            .repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(_compare(percent), "hub long, step int, a long, b long")
        )

    members = _members(postings, percent)
    links = stored(linked(_first_round(members)), "links")
    rest = _second_round(members, links)
    if not rest.isEmpty():
        links = links.unionByName(linked(rest))
    labels = connected_components(links.select("a", "b"))

    least = named.drop("digest")
    joined = least.join(labels, least["name"] == labels["node"]).select("name", "component", "least")
    groups = joined.groupBy("component").agg(F.min("least").alias("group_least"))
    linked = rejoin(joined, groups, ["component"]).select("name", "group_least")
    owners = stored(least.join(linked, "name", "left").select("name", F.coalesce("group_least", "least").alias("component_id")), "groups")
    return rejoin(nodes.drop("parity"), owners, ["name"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of stored documents whose 4-word shingles overlap by 85 percent or more."""
    return near_duplicates(documents(spark, base), words_per_shingle=4, percent=85)
