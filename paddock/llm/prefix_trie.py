"""The trie of shared conversation openings.

Conversations are sorted by their turns. In that order, the longest common
prefixes (LCP) of neighbours hold the whole trie: joining neighbours in
descending order of LCP with a union-find structure makes one node at every
merge. Blocks of sorted conversations build their own forests. Nodes that may
reach into the next block are contracted to a few numbers and merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize

#: Turns of distinct conversations that one block holds at a time.
BLOCK_TURNS = 1_000_000
DIGEST = 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, " \
       "saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: one row per conversation with its turns in order.

    A turn is a ``digest`` of its role and text and the number of ``words``
    between ASCII white space, so texts stay where they are. A null ``turn``
    number comes first; equal numbers are ordered by digest. Null roles and texts
    count as empty ones. Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn"), digest.alias("digest"), words.alias("words")).alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["digest"], t["words"])).alias("turns"))


def _distinct(sequences: DataFrame) -> DataFrame:
    """``path, words, conv_id, n, ends``: each distinct sequence of turns once, with its smallest
    conversation, their number and the digest of all their ids.

    That digest is sequential by nature, so the ids of one sequence pass through
    one task, as a sorted stream of which nothing is kept.
    """
    path = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    keyed = materialize(
        sequences.select("conv_id", F.unhex(path).alias("path"),
                         F.transform("turns", lambda t: t["words"]).alias("words")), "sequences")

    def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, n, ends = None, 0, 0, None
        for batch in batches:
            done = []
            for k, c in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if k != key:
                    if n:
                        done.append((first, n, ends.hexdigest()))
                    key, first, n, ends = k, c, 1, hashlib.sha256(str(c).encode())
                else:
                    n += 1
                    ends.update(b",%d" % c)
            yield _batch(done, ["first", "n", "ends"], [pa.int64(), pa.int64(), pa.string()])
        if n:
            yield _batch([(first, n, ends.hexdigest())], ["first", "n", "ends"], [pa.int64(), pa.int64(), pa.string()])

    ids = keyed.select("conv_id", F.md5("path").alias("key")).repartition("key").sortWithinPartitions("key", "conv_id")
    heads = ids.mapInArrow(digest_ids, "first long, n long, ends string")
    return keyed.join(heads, keyed["conv_id"] == heads["first"]).select("path", "words", "conv_id", "n", "ends")


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def common_turns(a: bytes, b: bytes) -> int:
    """Leading turns that two sequences of turn digests share."""
    lo, hi = 0, min(len(a), len(b)) // DIGEST
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if a[: mid * DIGEST] == b[: mid * DIGEST]:
            lo = mid
        else:
            hi = mid - 1
    return lo


class Forest:
    """The trie over one block of sorted distinct sequences.

    Every node has its depth, parent, members ``n``, smallest conversation
    ``low``, ``children``, ``leaves`` and ``saved`` words of its subtree, itself
    included, and ``ends``, the digest of the conversations that end there.
    """

    def __init__(self, rows: list[tuple]):
        self.rows = rows
        self.depth, self.parent, self.n, self.low = [], [], [], []
        self.children, self.leaves, self.saved, self.ends, self.words = [], [], [], [], []
        self._root = list(range(len(rows)))
        self._top = [self._add(len(path) // DIGEST, low, n, ends, i) for i, (path, _, low, n, ends) in enumerate(rows)]
        shared = [common_turns(a[0], b[0]) for a, b in zip(rows, rows[1:])]
        for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            self._merge(self._find(i), self._find(i + 1), shared[i])
        self.trunk = self._raise(self._top[self._find(0)], 0, 0)
        self._close(self.trunk)

    def _add(self, depth: int, low: int, n: int, ends: str, row: int) -> int:
        words = self.rows[row][1]
        for values, value in ((self.depth, depth), (self.parent, -1), (self.n, n), (self.low, low), (self.children, 0),
                              (self.leaves, 0), (self.saved, 0), (self.ends, ends),
                              (self.words, words[depth - 1] if depth else 0)):
            values.append(value)
        return len(self.depth) - 1

    def _find(self, i: int) -> int:
        root = self._root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def _close(self, node: int) -> None:
        """Add the node itself to its subtree's totals; no more children will come."""
        self.saved[node] += (self.n[node] - 1) * self.words[node]
        self.leaves[node] += not self.children[node]

    def _adopt(self, parent: int, child: int) -> None:
        self._close(child)
        self.parent[child] = parent
        self.children[parent] += 1
        self.leaves[parent] += self.leaves[child]
        self.saved[parent] += self.saved[child]

    def _raise(self, node: int, depth: int, row: int) -> int:
        """The ancestor at ``depth``, with nodes of one child each on the way."""
        while self.depth[node] > depth:
            above = self._add(self.depth[node] - 1, self.low[node], self.n[node], NO_ENDS, row)
            self._adopt(above, node)
            node = above
        return node

    def _merge(self, a: int, b: int, depth: int) -> None:
        """Join two components whose sequences part after ``depth`` turns."""
        one, two = self._raise(self._top[a], depth, a), self._raise(self._top[b], depth, b)
        self.children[one] += self.children[two]
        self.leaves[one] += self.leaves[two]
        self.saved[one] += self.saved[two]
        self.n[one] += self.n[two]
        self.low[one] = min(self.low[one], self.low[two])
        if self.ends[one] == NO_ENDS:
            self.ends[one] = self.ends[two]
        self.parent[two] = -2 - one
        self._root[b] = a
        self._top[a] = one

    def place(self, node: int) -> int:
        """The node itself, or the one that it was merged into."""
        while self.parent[node] < -1:
            node = -2 - self.parent[node]
        return node

    def border(self) -> dict[int, str]:
        """Nodes above the first and the last sequence, the root included, each with a key of
        its turns. Only these can reach into another block."""
        found: dict[int, str] = {}
        for row in {0, len(self.rows) - 1}:
            path, above = self.rows[row][0], []
            node = self.place(row)
            while node >= 0:
                above.append(node)
                node = self.place(self.parent[node]) if self.parent[node] >= 0 else -1
            key = hashlib.md5()
            for depth, node in enumerate(reversed(above)):
                key.update(path[(depth - 1) * DIGEST : depth * DIGEST] if depth else b"")
                found[node] = key.hexdigest()
        return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "conv_id", "n", "ends"))):
            rows.append(row)
            held += len(row[1]) + 1
            if held >= BLOCK_TURNS:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def _forest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Finished nodes of each block (``key`` null), and its border nodes without what
    their border children add."""
    for rows in _blocks(batches):
        f = Forest(rows)
        border = f.border()
        whole = list(zip(f.leaves, f.saved))
        for i in border:
            f.leaves[i] -= not f.children[i]
            f.saved[i] -= (f.n[i] - 1) * f.words[i]
        for i in border:
            if f.parent[i] >= 0:
                up = f.place(f.parent[i])
                f.children[up] -= 1
                f.leaves[up] -= whole[i][0]
                f.saved[up] -= whole[i][1]
        out = []
        for i in range(len(f.depth)):
            if f.parent[i] >= -1:
                up = f.place(f.parent[i]) if f.parent[i] >= 0 else -1
                above = border.get(up)
                out.append((i, border.get(i), above, None if above or up < 0 else f.low[up]))
        yield pd.DataFrame(
            {"key": [k for _, k, _, _ in out], "above": [a for _, _, a, _ in out],
             "parent_conv_id": pd.array([p for *_, p in out], dtype="Int64"),
             **{name: [values[i] for i, *_ in out] for name, values in (
                 ("conv_id", f.low), ("depth", f.depth), ("n_convs", f.n), ("n_children", f.children),
                 ("n_leaves", f.leaves), ("saved_tokens", f.saved), ("ends_sha256", f.ends), ("words", f.words))}})


def _join_border(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of the merged border nodes, from the deepest up."""
    nodes = {r["key"]: r for part in parts for r in part.to_dict("records")}
    for node in sorted(nodes.values(), key=lambda r: -r["depth"]):
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["n_leaves"] += not node["n_children"]
        if node["depth"]:
            above = nodes[node["above"]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    for node in nodes.values():
        node["parent_conv_id"] = nodes[node["above"]]["conv_id"] if node["depth"] else None
    if nodes:
        out = pd.DataFrame(nodes.values())
        yield out.assign(parent_conv_id=out["parent_conv_id"].astype("Int64"))[
            ["key", *(c.split()[0] for c in NODE.split(", "))]]


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one (depth 0) on.

    ``sequences`` holds ``conv_id``, not null and unique, and ``turns`` as
    ``conversation_turns`` makes them; a conversation may have none. A node's
    members are the conversations that start with it: ``conv_id`` is the smallest
    and ``n_convs`` their number. ``n_leaves`` and ``saved_tokens`` cover its
    subtree; the latter counts words that a cache of openings would not read
    again. ``ends_sha256`` is the SHA-256 of the comma-joined ids of the members
    that end there. No conversations give no rows.

    The border nodes that are merged in one task number at most two conversation
    lengths per block of a million turns.
    """
    order = _distinct(sequences).repartitionByRange("path").sortWithinPartitions("path")
    schema = "key string, above string, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, " \
             "n_leaves long, saved_tokens long, ends_sha256 string, words long"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _forest_rows(batches):
            yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

    arrow = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                       for name, kind in (c.split() for c in schema.split(", "))])
    nodes = materialize(order.mapInArrow(build, schema), "forests")
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
    open_ = nodes.where("key is not null").groupBy("key").agg(
        *(F.first(c).alias(c) for c in ("above", "depth", "words")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), ends.alias("ends_sha256"))
    border = materialize(open_.repartition(1).mapInPandas(_join_border, f"key string, {NODE}"), "border")
    named = border.select(F.col("key").alias("above"), F.col("conv_id").alias("named"))
    inner = nodes.where("key is null").join(named, "above", "left") \
        .withColumn("parent_conv_id", F.coalesce("named", "parent_conv_id"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return border.select(columns).unionByName(inner.select(columns))
