"""The trie of conversation prefixes: which conversations begin alike, and what sharing the beginnings saves.

Conversations are dealt to shards by ranges of their turn sequences, so the members of a node stand
next to each other. A shard sorts its rows as a padded matrix of turn numbers; where a row differs from
the one before, nodes start, and sums between starts give every depth at once. Only nodes that hold
the first or last conversation of a shard can go on in another one. These seams, at most two chains of
nodes per shard, are joined in a second pass of the same kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage

#: Turns compared at once. Only conversations that still share their beginning go on to the next columns.
COLUMNS = 16
#: Rows of an Arrow batch that a task hands on.
BATCH = 50_000

NO_ENDS = hashlib.sha256().hexdigest()

#: Which chain of its shard a node lies on: that of the first conversation, that of the last one, or neither.
FIRST, LAST, INNER = 0, 1, 2

_COUNTS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PART = f"shard int, side int, depth int, {_COUNTS}, parent_side int, parent_conv_id long, a long, b long, n_chars long, ends string"
_SEAM = f"shard int, side int, depth int, node long, leads boolean, {_COUNTS}, parent_conv_id long"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text -> ``conv_id`` and its ``turns`` in order.

    A turn becomes two 64-bit hashes of role and text and its length, so texts are never shuffled.
    Null turns come first; a null role or text is empty; ties stand in the order of their hashes.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.length(text).cast("long").alias("n_chars"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.n_chars.alias("n_chars"))).alias("turns"))


def turn_numbers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each pair of hashes, in their order."""
    order = np.lexsort((b, a))
    new = np.zeros(len(a), np.int64)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    numbers = np.empty(len(a), np.int64)
    numbers[order] = np.cumsum(new)
    return numbers


def sort_sequences(numbers: np.ndarray, start: np.ndarray, length: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the sequences ``numbers[start: start + length]``, and how many leading turns each shares with the one before.

    The first one shares -1, fewer than the root has.
    """
    order = np.argsort(tie, kind="stable")
    shared = np.zeros(len(order), np.int64)
    active, group, done = np.arange(len(order)), np.zeros(len(order), np.int64), 0
    while len(active) > 1:
        rows = order[active]
        matrix = np.full((len(rows), COLUMNS), -1)
        for j in range(COLUMNS):
            longer = np.flatnonzero(length[rows] > done + j)
            matrix[longer, j] = numbers[start[rows[longer]] + done + j]
        ranks = np.lexsort((*matrix.T[::-1], group))
        order[active] = rows = rows[ranks]
        matrix = matrix[ranks]
        differs = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        together = group[1:] == group[:-1]
        alike = np.minimum(done + (~differs).sum(axis=1), np.minimum(length[rows[1:]], length[rows[:-1]]))
        shared[active[1:][together]] = alike[together]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = ~together | differs[:, -1]
        done += COLUMNS
        goes_on = (length[rows] >= done) & ~(new[1:] & new[:-1])
        group = np.cumsum(new[:-1])[goes_on]
        active = active[goes_on]
    if len(shared):
        shared[0] = -1
    return order, shared


def fold_nodes(shared: np.ndarray, length: np.ndarray, n_chars: np.ndarray, cells: dict[str, np.ndarray], seams: bool) -> Iterator[dict[str, np.ndarray]]:
    """The nodes of sorted sequences, a table for each depth from the deepest to the root.

    ``cells`` holds what every row brings to its nodes of depth 0, 1, ..., row after row, and ``n_chars``
    the length of each such node's last text. With ``seams``, the nodes of the first and the last row
    are open: their own savings, and they as children, are left to be counted when all their members are known.
    """
    at = np.cumsum(length + 1) - length - 1
    saved, leaves = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    levels = [np.arange(len(length))]
    while len(deeper := levels[-1][length[levels[-1]] >= len(levels)]):
        levels.append(deeper)
    children, whole = np.zeros(0, np.int64), np.zeros(0, bool)
    while levels:
        rows = levels.pop()
        depth = len(levels)
        start = np.flatnonzero(shared[rows] < depth)
        first, cell = rows[start], at[rows] + depth
        total = {name: (np.minimum if name == "conv_id" else np.add).reduceat(values[cell], start) for name, values in cells.items()}
        parent = np.searchsorted(first, children, "right") - 1
        total["n_children"] += np.bincount(parent[whole], minlength=len(first))
        side = np.full(len(first), INNER)
        if seams:
            side[-1] = LAST if rows[-1] == len(length) - 1 else INNER
            side[0] = FIRST if rows[0] == 0 else side[0]
        own = side == INNER
        saved[first] += own * (total["n_convs"] - 1) * n_chars[at[first] + depth]
        leaves[first] += own * (total["n_children"] == 0)
        total["saved_tokens"] += np.add.reduceat(saved[rows], start)
        total["n_leaves"] += np.add.reduceat(leaves[rows], start)
        members = np.diff(np.append(start, len(rows)))
        yield total | {"depth": np.full(len(first), depth), "side": side, "row": first, "rows": rows, "members": members, "parent_of_deeper": parent}
        children, whole = first, own


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    batches = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy(zero_copy_only=False)


def _with_parents(levels: Iterator[dict[str, np.ndarray]]) -> Iterator[dict[str, np.ndarray]]:
    """Each level with the smallest member and the side of its nodes' parents; those of the root are -1."""
    below = None
    for level in levels:
        if below:
            parent = level["parent_of_deeper"]
            yield below | {"parent_conv_id": level["conv_id"][parent], "parent_side": level["side"][parent]}
        below = level
    if below:
        nothing = np.full(len(below["row"]), -1)
        yield below | {"parent_conv_id": nothing, "parent_side": nothing}


def _ids_at_ends(conv: np.ndarray, shared: np.ndarray, length: np.ndarray) -> dict[int, str]:
    """First row of equal sequences -> their ids, joined by commas."""
    new = np.ones(len(conv), bool)
    new[1:] = (shared[1:] < length[1:]) | (length[:-1] < length[1:])
    start = np.flatnonzero(new)
    ids = list(map(str, conv.tolist()))
    return {i: ",".join(ids[i:j]) for i, j in zip(start.tolist(), [*start[1:].tolist(), len(ids)], strict=True)}


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; of the open ones what this shard knows, with the turns that lead to them."""
    table = _table(batches)
    if table is None:
        return
    conv, turns = _column(table, "conv_id"), table.column("turns").chunk(0)
    length = np.diff(turns.offsets.to_numpy()).astype(np.int64)
    a, b, chars = (turn.to_numpy(zero_copy_only=False) for turn in turns.flatten().flatten())
    begin = np.cumsum(length) - length
    order, shared = sort_sequences(turn_numbers(a, b), begin, length, conv)
    conv, begin, length = conv[order], begin[order], length[order]
    at = np.cumsum(length + 1) - length - 1
    n_chars = np.zeros(len(chars) + len(length), np.int64)
    # A row's cells are its root and then its turns.
    turn_cells = np.ones(len(n_chars), bool)
    turn_cells[at] = False
    of_turn = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(len(chars))
    n_chars[turn_cells] = chars[of_turn]
    none = np.zeros(len(n_chars), np.int64)
    cells = {"conv_id": np.repeat(conv, length + 1), "n_convs": none + 1, "n_children": none, "n_leaves": none, "saved_tokens": none}
    ends = _ids_at_ends(conv, shared, length)
    shard = TaskContext.get().partitionId()

    def emit(nodes: dict[str, np.ndarray], side: np.ndarray, turn: np.ndarray | None, ids: list[str | None]) -> Iterator[pa.RecordBatch]:
        n = len(side)
        nothing = pa.nulls(n, pa.int64())
        columns = [np.full(n, shard, np.int32), side.astype(np.int32), nodes["depth"].astype(np.int32),
                   *(nodes[name] for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
                   nodes["parent_side"].astype(np.int32), nodes["parent_conv_id"],
                   *((nothing,) * 3 if turn is None else (a[turn], b[turn], chars[turn])), pa.array(ids, pa.string())]
        batch = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                           names=[field.split()[0] for field in _PART.split(", ")])
        for i in range(0, n, BATCH):
            yield batch.slice(i, BATCH)

    picked = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "depth", "parent_side", "parent_conv_id")
    for level in _with_parents(fold_nodes(shared, length, n_chars, cells, seams=True)):
        depth, rows = int(level["depth"][0]), level["row"]
        ids = [ends[row] if last else None for row, last in zip(rows.tolist(), (length[rows] == depth).tolist(), strict=True)]
        inner = np.flatnonzero(level["side"] == INNER)
        if len(inner):
            yield from emit({k: level[k][inner] for k in picked}, level["side"][inner], None,
                            [NO_ENDS if ids[i] is None else hashlib.sha256(ids[i].encode()).hexdigest() for i in inner])
        for side, row, node in ((FIRST, 0, 0), (LAST, len(length) - 1, -1)):
            if length[row] >= depth:
                counted = level["side"][node] == side
                part = {k: level[k][[node]] for k in picked}
                if not counted:  # the other chain brings this node's counts
                    part |= {k: np.zeros(1, np.int64) for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
                # The root has no turn; any will do.
                turn = begin[[row]] + depth - 1 if depth else None
                yield from emit(part, np.array([side]), turn, [ids[node] if counted else None])


def _join_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open nodes of all shards -> for each of their entries the whole node's numbers; one entry ``leads``."""
    table = _table(batches)
    if table is None:
        return
    table = table.sort_by([("shard", "ascending"), ("side", "ascending"), ("depth", "ascending")])
    depth = _column(table, "depth").astype(np.int64)
    root = np.flatnonzero(depth == 0)
    length = np.diff(np.append(root, len(depth))) - 1
    turn = np.flatnonzero(depth)
    numbers = np.zeros(len(depth), np.int64)
    a, b = (_column(table.take(turn), name) for name in ("a", "b"))
    numbers[turn] = turn_numbers(a, b)
    order, shared = sort_sequences(numbers, root + 1, length, root)
    root, length = root[order], length[order]
    # Entries in the order of the sorted chains.
    entry = np.repeat(root - (np.cumsum(length + 1) - length - 1), length + 1) + np.arange(len(depth))
    table = table.take(entry)
    cells = {name: _column(table, name) for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    n_chars = table.column("n_chars").fill_null(0).to_numpy()
    at = np.cumsum(length + 1) - length - 1
    before = 0
    for level in _with_parents(fold_nodes(shared, length, n_chars, cells, seams=False)):
        node = np.repeat(np.arange(len(level["row"])), level["members"])
        entries = at[level["rows"]] + int(level["depth"][0])
        columns = [table.column(name).take(pa.array(entries)).combine_chunks() for name in ("shard", "side", "depth")]
        columns += [pa.array(before + node), pa.array(np.isin(level["rows"], level["row"]))]
        columns += [pa.array(level[name][node]) for name in (*cells, "parent_conv_id")]
        before += len(level["row"])
        yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in _SEAM.split(", ")])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces of the id lists of nodes -> a digest per node. Only one piece is held at a time."""
    node, digest = None, None
    nodes, digests = [], []
    for batch in batches:
        for next_node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if next_node == node:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = next_node, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([*nodes, node], pa.int64()), pa.array([*digests, digest.hexdigest()])],
                                         names=["node", "ends_sha256"])


def prefix_nodes(convs: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, from ``conv_id`` and ``turns`` as :func:`conversation_turns` gives them.

    A node stands for the conversations, its members, that start with the same ``depth`` turns; the root has none.
    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id, null for the root), n_convs,
    n_children, n_leaves (childless nodes below it, or itself), saved_tokens (characters saved in its subtree if each
    node's last turn is stored once instead of once per member) and ends_sha256 (digest of the ids of
    members with no further turn, ascending, comma-joined).

    Conversations without turns belong to the root alone; a repeated id counts as often as it occurs.
    No conversations give no nodes. A shard must fit a task's memory (24 bytes a turn), and
    so must the seams: two conversations per shard.
    """
    convs = cut_lineage(convs.select("conv_id", "turns"))
    parts = cut_lineage(convs.repartitionByRange("turns", "conv_id").mapInArrow(_shard_nodes, _PART))
    is_open = F.col("side") != INNER
    seams = cut_lineage(parts.where(is_open).drop("ends", "parent_side", "parent_conv_id").repartition(1).mapInArrow(_join_seams, _SEAM))
    place = ["shard", "side", "depth"]
    pieces = parts.where(is_open & F.col("ends").isNotNull()).select(*place, "ends").join(seams.select(*place, "node"), place)
    first_id = F.substring_index("ends", ",", 1).cast("long")
    digests = pieces.select("node", first_id.alias("first_id"), "ends").repartition("node").sortWithinPartitions(
        "node", "first_id").mapInArrow(_digest_ends, "node long, ends_sha256 string")
    counts = [F.col(field.split()[0]) for field in _COUNTS.split(", ")[1:]]
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    opened = seams.where("leads").join(digests, "node", "left").select(
        "conv_id", "depth", parent, *counts, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    above = seams.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("found"))
    inner = parts.where(~is_open).join(above, ["shard", "parent_side", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), *counts, F.col("ends").alias("ends_sha256"))
    return opened.union(inner).withColumn("depth", F.col("depth").cast("long"))
