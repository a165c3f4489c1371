"""The tree of conversation prefixes: who shares which opening turns, and what a shared opening saves.

A node is a distinct sequence of first turns. The tree is peeled from its
deepest nodes: conversations that end at a depth join the nodes that survived
from below, equal ones merge, and each node loses its last turn to be grouped
again one depth higher. A node is complete when its depth has been grouped, so
its totals and its place in the tree come out of the same pass.

Conversations are sorted by their turns first, so that blocks of neighbours can
be peeled on their own. Only the nodes above a block's first and last
conversation may have members elsewhere. They leave the block with what is
complete below them and are peeled once more together: two paths per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored

KEY_BYTES = 16
STEP = np.dtype([("key", f"S{KEY_BYTES}"), ("words", "<i8")])  # one node on a conversation's path
ROOT = np.array([(b"root", 0)], STEP).tobytes()
NOBODY = np.iinfo(np.int64).max
TOTALS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ("node binary, parent binary, depth long, words long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, open boolean")


def conversation_path(turns: Column) -> Column:
    """The nodes from the root to the end of a conversation, given its turns as an array of (role, text).

    A null role or text counts as empty; no turns, or a null array, give the root alone.
    """
    def walk(rows: pa.Array) -> pa.Array:
        paths = []
        for conversation in rows.to_pylist():
            path, key = [ROOT], b""
            for turn in conversation or ():
                role, text = ((value or "").encode() for value in turn.values())
                key = blake2b(b"%s%d:%s%s" % (key, len(role), role, text), digest_size=KEY_BYTES).digest()
                path.append(key + len(text.split()).to_bytes(8, "little"))
            paths.append(b"".join(path))
        return pa.array(paths, pa.binary())

    walk.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(walk, "binary")(turns)


def conversation_end(path: Column) -> Column:
    """The node at which a path ends."""
    return F.substring(path, F.length(path) - STEP.itemsize + 1, F.lit(KEY_BYTES))


def prefix_tree(paths: DataFrame, key: str = "conv_id", path: str = "path") -> DataFrame:
    """One row per node of the tree over conversations, given their whole-number keys and paths.

    `node` and `parent` identify a node and the one above it; `conv_id` is the
    smallest member of a node, `parent_conv_id` that of its parent (`parent` and
    `parent_conv_id` are null for the root). `n_convs` counts members, `n_children` the nodes
    right below, `n_leaves` the childless nodes in the subtree (a node is in
    its own), and `saved_tokens` the words that need no second reading if every
    node's last turn is read once. Rows with equal keys are separate members;
    rows with a null key are left out. No conversations give no nodes.
    """
    distinct = (paths.where(F.col(key).isNotNull()).groupBy(F.col(path).alias("path"))
                .agg(F.min(key).cast("long").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))
    blocks = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_peel_blocks, NODES),
                    "conversation-blocks")
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *TOTALS[1:]]
    tops = stored(blocks.where("open").repartition(1).mapInArrow(_peel_tops, NODES), "conversation-tops")
    inner = blocks.where("not open and parent_conv_id is not null").select(*columns)
    below_tops = blocks.where("not open and parent_conv_id is null").drop("parent_conv_id").join(
        tops.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return inner.unionByName(below_tops.select(*columns)).unionByName(tops.select(*columns))


def _peel_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peels each batch of sorted paths."""
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column(0).to_pylist()
        steps = np.frombuffer(b"".join(paths), STEP)
        ends = np.cumsum([len(p) // STEP.itemsize for p in paths])
        starts = np.concatenate([[0], ends[:-1]])
        depth = np.arange(len(steps)) - np.repeat(starts, ends - starts)
        outer = np.concatenate([steps["key"][:ends[0]], steps["key"][starts[-1]:]])
        zero = np.zeros(len(paths), np.int64)
        yield _peel(steps["key"], steps["words"], depth, np.arange(len(steps)) - 1, ends - 1,
                    [batch.column(1).to_numpy(), batch.column(2).to_numpy(), zero, zero, zero], outer)


def _peel_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peels the nodes that blocks left open. All nodes above them are among them."""
    rows = list(batches)
    if not sum(batch.num_rows for batch in rows):
        return
    table = pa.Table.from_batches(rows)
    key, parent = (np.array(table[name].fill_null(b"").to_pylist(), f"S{KEY_BYTES}") for name in ("node", "parent"))
    number = {name: table[name].to_numpy() for name in ("depth", "words", *TOTALS)}
    order = np.argsort(key)
    above = order[np.minimum(np.searchsorted(key, parent, sorter=order), len(key) - 1)]
    yield _peel(key, number["words"], number["depth"], above, np.arange(len(key)),
                [number[name] for name in TOTALS], key[:0])


def _peel(key: np.ndarray, words: np.ndarray, depth: np.ndarray, above: np.ndarray, items: np.ndarray,
          totals: list[np.ndarray], outer: np.ndarray) -> pa.RecordBatch:
    """Groups items from the deepest to the root; returns a row per node.

    `key`, `words`, `depth` and `above` (the place of the parent) describe
    nodes by place; a node may have several places. Items start at places, with
    their totals. Nodes whose key is in `outer` stay open: they keep what is
    below them to themselves.
    """
    _, code = np.unique(key, return_inverse=True)
    is_outer = np.isin(key, outer)
    by_depth = np.argsort(depth[items], kind="stable")
    cuts = np.searchsorted(depth[items][by_depth], np.arange(depth[items].max() + 2))
    at, state, rows, below = np.zeros(0, np.int64), [t[:0] for t in totals], [], None
    for level in range(len(cuts) - 2, -1, -1):
        ended = by_depth[cuts[level]:cuts[level + 1]]
        at = np.concatenate([at, items[ended]])
        order = np.argsort(code[at], kind="stable")
        first = np.flatnonzero(np.diff(code[at][order], prepend=-1))
        merged = [np.concatenate([s, t[ended]])[order] for s, t in zip(state, totals)]
        conv, n, children, leaves, saved = (np.minimum.reduceat(merged[0], first),
                                            *(np.add.reduceat(m, first) for m in merged[1:]))
        if below is not None:  # the nodes one deeper now learn their parents
            group = np.empty(len(at), np.int64)
            group[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(at)))
            place, parents = at[order][first], group[:len(below[0])]
            rows.append((*below, np.where(is_outer[place], NOBODY, conv)[parents]))
        at = at[order][first]
        open_ = is_outer[at]
        leaves = np.where(~open_ & (children == 0), 1, leaves)
        saved = np.where(open_, saved, saved + (n - 1) * words[at])
        below = (at, conv, n, children, leaves, saved)
        state = [np.where(open_, rest, total) for rest, total in
                 zip((NOBODY, 0, 0, 0, 0), (conv, n, np.ones_like(n), leaves, saved))]
        at = above[at]
    rows.append((*below, np.full(len(below[0]), NOBODY)))
    at, conv, n, children, leaves, saved, parent_conv = map(np.concatenate, zip(*rows))
    names, size = key.astype(f"S{KEY_BYTES}"), pa.binary(KEY_BYTES)
    node, parent = (pa.FixedSizeBinaryArray.from_buffers(size, len(at), [None, pa.py_buffer(names[p].tobytes())])
                    .cast(pa.binary()) for p in (at, above[at]))
    parent = pc.if_else(pa.array(depth[at] > 0), parent, None)
    return pa.RecordBatch.from_arrays(
        [node, parent, *map(pa.array, (depth[at], words[at], conv)), pa.array(parent_conv, mask=parent_conv == NOBODY),
         *map(pa.array, (n, children, leaves, saved, is_outer[at]))],
        names=["node", "parent", "depth", "words", "conv_id", "parent_conv_id", *TOTALS[1:], "open"])


def member_digests(members: DataFrame, group: str, member: str) -> DataFrame:
    """(group, digest): SHA-256 of each group's members in ascending order, as decimal numbers joined by commas.

    Members stream past in order, so a group of any size needs no room in
    memory. Null members are left out.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            groups, digests = [], []
            keys, numbers = batch.column(0), batch.column(1).to_pylist()
            encoded = keys.dictionary_encode()
            codes = encoded.indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(numbers)]):
                key, text = keys[start].as_py(), ",".join(map(str, numbers[start:end])).encode()
                if key == current:
                    state.update(b"," + text)
                    continue
                if state is not None:
                    groups.append(current)
                    digests.append(state.hexdigest())
                current, state = key, sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.binary()), pa.array(digests, pa.string())],
                                             names=[group, "digest"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])],
                                             names=[group, "digest"])

    rows = members.select(group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull())
    return rows.repartition(group).sortWithinPartitions(group, member).mapInArrow(
        digest, f"`{group}` binary, digest string")
