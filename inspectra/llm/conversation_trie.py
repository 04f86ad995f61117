"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A turn is named by 126 hash bits, and a conversation is the list of its turns' names.  Conversations are
dealt by range over their turns, so that those with a common opening lie side by side.  Each shard sorts its rows
as padded matrices of turn names; accumulated masks of where a column changes mark the rows at which nodes
begin, and sums between those rows give every node of a depth at once.  Only nodes on the path to a shard's first or last
row can go on in another shard; they are added up afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.shared import quoted, rejoin, stored

#: Turns in one shard, about; a conversation is never split.
SHARD_TURNS = 1 << 20
#: Turns side by side in one matrix, so that one long conversation doesn't widen the rows of the others.
COLUMNS = 16

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "shard int, node binary, parent binary, before long, through long, last_end boolean, ends string")


def named_turns(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns``, each by two hashes of role and text and its number of words.

    Turns go by ``order_col``, NULL first; those with the same value by role, then text.  NULL roles and texts are empty.
    Rows without a conversation id are left out.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turn = F.struct(F.col(quoted(order_col)).alias("at"), text("role").alias("role"), text("text").alias("text"))
    bits = lambda *cols: F.shiftrightunsigned(F.xxhash64(*cols), 1)
    return (
        turns.where(F.col(quoted(id_col)).isNotNull())
        .groupBy(F.col(quoted(id_col)).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(
            bits(t.role, t.text).alias("high"), bits(F.lit(1), t.text, t.role).alias("low"),
            F.regexp_count(t.text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))).alias("turns")))


def _order(first: np.ndarray, names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Row order by turn names, shorter rows first, then by id; one lexsort for every few columns, the last ones first."""
    sizes, rank = np.diff(first), np.zeros(len(ids), np.int64)
    for low in reversed(range(0, int(sizes.max(initial=0)), COLUMNS)):
        rows = np.flatnonzero(sizes > low)
        column = low + np.arange(COLUMNS)
        inside = column < sizes[rows, None]
        padded = np.where(inside, names[:, np.where(inside, first[rows, None] + column, 0)], -1)
        keys = np.concatenate((padded.transpose(2, 0, 1).reshape(-1, len(rows)), rank[None, rows]))
        order = np.lexsort(keys[::-1])
        new = (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
        rank[:] = 0  # rows that end before these columns come first
        rank[rows[order]] = 1 + np.concatenate(([0], np.cumsum(new)))
    return np.lexsort((ids, rank))


def _shard(shard: int, ids: np.ndarray, first: np.ndarray, names: np.ndarray, words: np.ndarray):
    """Yield the nodes of one shard's conversations, depth by depth, as record batches."""
    order = _order(first, names, ids)
    sizes, first, ids = np.diff(first)[order], first[:-1][order], ids[order]
    rows, same = np.arange(len(ids)), np.zeros(len(ids), np.int64)  # same: leading turns shared with the row before
    changed, at, deepest = rows == 0, rows, int(sizes.max())
    for depth in range(1, deepest + 1):
        at = at[sizes[at] >= depth]
        place = first[at] + depth - 1
        differs = np.ones(len(at), bool)
        near = np.flatnonzero(np.diff(at, prepend=-2) == 1)  # the row before is as long
        differs[near] = (names[:, place[near]] != names[:, place[near - 1]]).any(axis=0)
        changed[at] |= differs
        same[at[~changed[at]]] = depth
    leaf = np.append(same[1:], -1) < sizes

    total = np.concatenate(([0], np.cumsum(words)))
    path = {row: [hashlib.sha256().digest()] for row in (0, len(ids) - 1)}  # names of the nodes that may go on elsewhere
    for row, keys in path.items():
        running = hashlib.sha256()
        for i in range(first[row], first[row] + sizes[row]):
            running.update(names[:, i].tobytes())
            keys.append(running.digest())
    above, upper, upper_node, at = np.zeros(len(ids), np.int64), None, [], rows
    for depth in range(deepest + 1):
        begins = np.flatnonzero((same[at] < depth) | (np.arange(len(at)) == 0))
        stops = np.append(begins[1:], len(at))
        add = lambda values: np.add.reduceat(values, begins)
        least = np.minimum.reduceat(ids[at], begins)
        branches = (sizes[at] > depth) & (same[at] <= depth)
        level = max(depth, 1)
        saved = np.where(same[at] >= level, total[first[at] + same[at]] - total[np.minimum(first[at] + level - 1, len(words))], 0)
        ends = add((sizes[at] == depth).astype(np.int64))
        texts = [",".join(map(str, ids[at[b : b + n]].tolist())) if n else "" for b, n in zip(begins.tolist(), ends.tolist(), strict=True)]
        node, parent, before, through, last_end = ([None] * len(begins) for _ in range(5))
        for row, k in ((0, 0), (len(ids) - 1, len(begins) - 1)):
            if sizes[row] >= depth:
                node[k] = path[row][depth]
                before[k], through[k] = (int(total[first[row] + d] - total[first[row]]) for d in (max(depth - 1, 0), depth))
                last_end[k] = bool(sizes[-1] == depth and path[len(ids) - 1][depth] == node[k])
        parents = pa.nulls(1, pa.int64())
        if depth:
            up = above[at[begins]]
            parents, parent = pa.array(upper[up]), [upper_node[k] for k in up.tolist()]
        above[at] = np.repeat(np.arange(len(begins)), stops - begins)
        upper, upper_node = least, node
        yield pa.RecordBatch.from_arrays([
            pa.array(least), pa.array(np.full(len(begins), depth)), parents,
            pa.array(stops - begins), pa.array(add(branches.astype(np.int64))), pa.array(add(leaf[at].astype(np.int64))), pa.array(add(saved)),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]), pa.array(np.full(len(begins), shard, np.int32)),
            pa.array(node, pa.binary()), pa.array(parent, pa.binary()), pa.array(before, pa.int64()), pa.array(through, pa.int64()),
            pa.array(last_end, pa.bool_()), pa.array([None if n is None else t for n, t in zip(node, texts, strict=True)], pa.string()),
        ], names=[part.split()[0] for part in _NODE.split(", ")])
        at = at[sizes[at] > depth]


def _shards(batches):
    """Nodes of all conversations in this task, which hold a range of the whole order."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table["turns"].combine_chunks()
        turns = lists.flatten()
        first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        names = np.stack([turns.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("high", "low")])
        yield from _shard(TaskContext.get().partitionId(), table["conv_id"].to_numpy(), first, names, turns.field("words").to_numpy(zero_copy_only=False))


def _hash_pieces(batches):
    """SHA-256 over the joined pieces of each node, which arrive in order; no piece is held longer than its batch."""
    node, running = None, None
    for batch in batches:
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])
                node, running = key, hashlib.sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def _recombined(nodes: DataFrame) -> DataFrame:
    """Add up the parts of nodes that may lie in several shards.

    Where a shard's first row goes on with a node of the shard before, that node's start was counted twice: as a
    child of its parent, as a leaf if the earlier part ended there, and with words that the two rows share.
    """
    parts = nodes.where("node is not null").withColumn("ended", F.lag("last_end").over(Window.partitionBy("node").orderBy("shard")))
    seam = parts.where("ended is not null").groupBy("shard").agg(
        F.max("depth").alias("shared"), F.max("through").alias("shared_words"), F.max_by("ended", "depth").cast("long").alias("shared_end"))
    again = F.col("ended").isNotNull()
    summed = parts.join(seam, "shard", "left").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.when(again & (F.col("depth") < F.col("shared")), 1).otherwise(0)).alias("n_children"),
        F.sum(F.col("n_leaves") - F.when(again, F.col("shared_end")).otherwise(0)).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(again, F.col("shared_words") - F.col("before")).otherwise(0)).alias("saved_tokens"))
    pieces = parts.where("ends != ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = pieces.mapInArrow(_hash_pieces, "node binary, ends_sha256 string")
    return summed.join(ends, "node", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie over conversations made by :func:`named_turns`, one row per distinct opening, the empty one included.

    A node is named by ``depth``, its number of turns, and ``conv_id``, its smallest member, whose first turns it stands for;
    ``parent_conv_id`` names the node above.  ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes right below and the childless ones
    in the whole subtree; ``saved_tokens`` are the words that need not be read again if each node of the subtree is read once;
    ``ends_sha256`` digests the ids of conversations that end here.  Without conversations there are no nodes.
    """
    conversations = stored(conversations, "conversations")
    spark, turns = conversations.sparkSession, conversations.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-turns // SHARD_TURNS))
    nodes = stored(conversations.repartitionByRange(shards, "turns", "conv_id").mapInArrow(_shards, _NODE), "trie-parts")
    whole = stored(_recombined(nodes), "trie-seams")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    names = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("node is null and parent is not null").drop("parent_conv_id")
    return (
        nodes.where("node is null and parent is null").select(columns)
        .unionByName(rejoin(below, names, ["parent"]).select(columns))
        .unionByName(whole.join(names, "parent", "left").select(columns)))


def conversation_trie(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """The prefix trie of a table of turns with ``role`` and ``text``; see :func:`named_turns` and :func:`prefix_trie`."""
    return prefix_trie(named_turns(turns, id_col, order_col))
