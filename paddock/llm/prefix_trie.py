"""Counting what conversations share: a trie of their common beginnings.

Turns are encoded by digest and equal conversations merged.  The distinct ones are
sorted and cut into ranges; in each range a ternary search tree is built over dense
turn numbers.  Sequences go in by median first, which keeps the tree balanced.  One pass from
the last node to the root then sums members, leaves and savings.  Only beginnings
that reach over the end of a range stand in several trees; each tree counts
what it is the first to hold, so their sums are merged by plain addition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

#: Turns of distinct conversations in one range, on average.
RANGE_TURNS = 200_000
#: Ids with the same quotient by this number are joined before they meet all others.
ID_RUN = 4096

NODE = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ending binary, node_key binary, parent_key binary")


def encode_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and `path`, a list of (code, size) in turn order.

    Reads conv_id, turn, role and text.  Null turns come first; turns of one number are
    in order of their codes.  A null role or text is empty; rows without conv_id are left out.
    A code is the 128-bit digest of role and text, a size the text's UTF-8 bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    coded = turns.where("conv_id is not null").select("conv_id", F.struct("turn", code.alias("code"), F.octet_length(text).alias("size")).alias("t"))
    in_order = F.sort_array(F.collect_list("t"))
    return coded.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["code"], t["size"])).alias("path"))


def _ending(path: Column) -> Column:
    """Digest of a whole conversation; equal ones end at the same node."""
    return F.unhex(F.md5(F.array_join(F.transform(path, lambda t: F.hex(t["code"])), "")))


class RangeTree:
    """Ternary search tree over sorted distinct sequences. Node 0 is the beginning that all share."""

    def __init__(self, paths: Sequence[Sequence[int]]) -> None:
        self.key, self.low, self.high, self.inner = [-1], [0], [0], [0]
        self.parent, self.depth, self.ends = [0], [0], [0] * len(paths)
        spans = [(0, len(paths))]
        while spans:
            first, last = spans.pop()
            if first < last:
                middle = (first + last) // 2
                self.ends[middle] = self._insert(paths[middle])
                spans += [(first, middle), (middle + 1, last)]

    def _insert(self, path: Sequence[int]) -> int:
        node = 0
        for code in path:
            links, slot = self.inner, node
            while (at := links[slot]) and self.key[at] != code:
                links, slot = (self.low if code < self.key[at] else self.high), at
            if not at:
                at = links[slot] = len(self.key)
                for column, value in ((self.key, code), (self.low, 0), (self.high, 0), (self.inner, 0),
                                      (self.parent, node), (self.depth, self.depth[node] + 1)):
                    column.append(value)
            node = at
        return node

    def along(self, path: Sequence[int]) -> list[int]:
        """The nodes that `path` passes, as far as it is in the tree."""
        nodes = [0]
        for code in path:
            at = self.inner[nodes[-1]]
            while at and self.key[at] != code:
                at = self.low[at] if code < self.key[at] else self.high[at]
            if not at:
                break
            nodes.append(at)
        return nodes


def _range_nodes(rows: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range. `edges` holds the last sequence before it and the first one after it."""
    rows = rows.assign(codes=[list(c) for c in rows["codes"]]).sort_values("codes", ignore_index=True)
    number = {code: i for i, code in enumerate(sorted({c for path in rows["codes"] for c in path}))}
    before, after = ([number.get(c, -1) for c in path] if path is not None else None for path in edges.loc[0, ["before", "after"]])
    tree = RangeTree([[number[c] for c in path] for path in rows["codes"]])

    n = len(tree.key)
    members, first, ending, size = [0] * n, [None] * n, [None] * n, [0] * n
    for end, copies, conv_id, digest, sizes in zip(tree.ends, rows["n"], rows["first"], rows["ending"], rows["sizes"]):
        members[end], first[end], ending[end] = copies, conv_id, digest
        for place in range(len(sizes) - 1, -1, -1):
            if size[end]:
                break  # this beginning has its sizes
            size[end], end = sizes[place] + 1, tree.parent[end]
    old = set(tree.along(before)) if before is not None else set()
    onward = tree.along(after) if after is not None else []
    goes_on = set(onward[:len(after)]) if after is not None else set()
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # a node comes after its parent
        if not leaves[node] and node not in goes_on and tree.inner[node] == 0:
            leaves[node] = 1
        saved[node] += (members[node] - (node not in old)) * max(size[node] - 1, 0)
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            children[up] += node not in old
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    keys: dict[int, bytes] = {}
    names = {i: code for code, i in number.items()}
    for node in sorted(old.union(onward)):
        keys[node] = hashlib.md5(keys[tree.parent[node]] + names[tree.key[node]]).digest() if node else b""
    ups = [None, *tree.parent[1:]]
    return pd.DataFrame({
        "depth": tree.depth, "conv_id": first, "parent_conv_id": pd.array([None if up is None or up in keys else first[up] for up in ups], "Int64"),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ending": ending,
        "node_key": [keys.get(i) for i in range(n)], "parent_key": [keys.get(up) for up in ups]})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per beginning that any conversation has, the empty one included.

    Reads conv_id and `path` as `encode_turns` gives them; ids are distinct.  A node is
    told by its smallest member conv_id and its depth.  n_convs: conversations that
    start so; n_children: ways to go on; n_leaves: ways to the end that nothing goes on from;
    saved_tokens: text bytes that storing every shared turn once saves from
    here on; ending: digest of the conversations that end here, else null.  No
    conversations give no rows.  A single conversation's codes must fit in a task.
    """
    rows = conversations.select("conv_id", "path", _ending(F.col("path")).alias("ending"))
    distinct = rows.groupBy("ending").agg(F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("first"))
    distinct = materialize(distinct.select("ending", "n", "first", F.col("path.code").alias("codes"), F.col("path.size").alias("sizes")), "distinct_conversations")
    turns = distinct.agg(F.sum(F.size("codes"))).first()[0] or 0
    ranges = max(1, turns // RANGE_TURNS, min(turns // 1000, distinct.sparkSession.sparkContext.defaultParallelism))
    ranged = materialize(distinct.repartitionByRange(ranges, "codes").withColumn("range", F.spark_partition_id()), "conversation_ranges")
    # One row per range, so their order is found in one task.
    order = Window.orderBy("range")
    edges = ranged.groupBy("range").agg(F.min("codes").alias("low"), F.max("codes").alias("high"))
    edges = edges.select("range", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    nodes = materialize(ranged.groupBy("range").cogroup(edges.groupBy("range")).applyInPandas(_range_nodes, NODE), "trie_nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("node_key is not null").groupBy("node_key").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ending").alias("ending"), F.max("parent_key").alias("parent_key"))
    merged = materialize(merged, "shared_nodes")
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending", "parent_key"]
    every = nodes.where("node_key is null").select(columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    found = every.join(parents, "parent_key", "left")
    return found.select("conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), *columns[3:8])


def ending_digests(conversations: DataFrame) -> DataFrame:
    """(ending, members_sha256): SHA-256 of the ids of equal conversations, ascending, joined by commas.

    Ids are joined in runs first, and the runs hashed as they stream by: not even
    a very large group of copies is held in memory.
    """
    run = F.floor(F.col("conv_id") / ID_RUN).alias("run")
    runs = conversations.groupBy(_ending(F.col("path")).alias("ending"), run).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("ending").to_pylist(), batch.column("ids").to_pylist()):
                if key == ending:
                    digest.update(b",")
                else:
                    done += [(ending, digest.hexdigest())] if digest else []
                    ending, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["ending", "members_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([ending], pa.binary()), pa.array([digest.hexdigest()])], ["ending", "members_sha256"])

    return runs.repartition("ending").sortWithinPartitions("ending", "run").mapInArrow(hashed, "ending binary, members_sha256 string")
