"""Prefix tree of conversations: what their shared beginnings save when stored or computed once.

Each turn becomes a fixed-length token, so a conversation is a string of tokens and conversations that
begin alike are neighbours in sorted order. Spark deals that order into shards. A shard keeps its
turns in a ternary search tree, filled from the median outwards so that it is balanced. Only nodes on the first
and last path of a shard can continue in the next one; these are merged in rounds of neighbouring
shards, until one range covers everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import stored
from meterline.operators.sizing import bounded_broadcast

# A token is 32 hex digits of the turn's SHA-256 and 8 of its word count.
DIGEST, TOKEN = 32, 40
WORD = r"[^\x20\x09-\x0D]+"
NO_MEMBER = hashlib.sha256(b"").hexdigest()
NODE_SCHEMA = ("shard long, open boolean, on_first boolean, on_last boolean, key string, parent_key string, "
               "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, words long, ends_sha256 string")
NODE_COLUMNS = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
RESULT_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: the tokens of its turns in order of ``turn`` (null first), then of the token.

    A null role or text counts as empty. Conversations named in ``conversations`` only have an empty path.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGEST)
    words = F.lpad(F.lower(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long"))), TOKEN - DIGEST, "0")
    rows = turns.select("conv_id", F.struct("turn", F.concat(digest, words).alias("token")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = F.array_sort(F.collect_list("turn"))  # leaves out nulls
    nulls_first = F.concat(F.filter(ordered, lambda t: t["turn"].isNull()), F.filter(ordered, lambda t: t["turn"].isNotNull()))
    return rows.groupBy("conv_id").agg(F.array_join(F.transform(nulls_first, lambda t: t["token"]), "").alias("path"))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the ids of equal conversations, so that a very common one becomes few rows."""
    for batch in batches:
        runs = batch.groupby("path", sort=False)["conv_id"].agg(["min", "size", lambda ids: ",".join(map(str, ids))])
        yield runs.reset_index().set_axis(["path", "first_id", "n", "ids"], axis=1)


@dataclass
class TurnTree:
    """Ternary search tree over turn ids; entry 0 is the root of the conversations.

    ``low``, ``high`` and ``below`` lead to smaller ids, greater ids and the next turn.
    """

    turn: list[int] = field(default_factory=lambda: [-1])
    low: list[int] = field(default_factory=lambda: [0])
    high: list[int] = field(default_factory=lambda: [0])
    below: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [-1])

    def insert(self, turns: list[int]) -> list[int]:
        """Add a conversation; returns the nodes on its path, the root first."""
        path, at = [0], 0
        for turn in turns:
            links, owner = self.below, at
            node = links[owner]
            while node and self.turn[node] != turn:
                links, owner = (self.low if turn < self.turn[node] else self.high), node
                node = links[owner]
            if not node:
                node = links[owner] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                for new in (self.low, self.high, self.below):
                    new.append(0)
            path.append(node)
            at = node
        return path


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1: the middle first, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _key(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:DIGEST]


def shard_nodes(sequences: list[tuple[str, int, int, str]], shard: int = 0) -> pd.DataFrame:
    """All nodes of a shard: its distinct ``sequences`` (path, members, smallest id, hash of the ids) in order."""
    tokens = [[path[at:at + TOKEN] for at in range(0, len(path), TOKEN)] for path, *_ in sequences]
    dictionary = sorted({t for turns in tokens for t in turns})
    ids = {t: i for i, t in enumerate(dictionary)}
    tree, members, smallest, ends = TurnTree(), [0], [None], {}
    for at in median_order(len(sequences)):
        _, n, first, digest = sequences[at]
        path = tree.insert([ids[t] for t in tokens[at]])
        ends[path[-1]] = digest
        grown = len(tree.turn) - len(members)
        members += [0] * grown
        smallest += [None] * grown
        for node in path:
            members[node] += n
            smallest[node] = first if smallest[node] is None else min(first, smallest[node])
    # On the first and last path other shards may go on.
    edges = [tree.insert([ids[t] for t in tokens[at]]) for at in (0, -1)]
    first, last = map(set, edges)
    keys = {node: _key("".join(turns[:depth])) for path, turns in zip(edges, (tokens[0], tokens[-1]))
            for depth, node in enumerate(path)}
    size = len(members)
    depth, children, leaves, saved = [0] * size, [0] * size, [0] * size, [0] * size
    words = [0] + [int(dictionary[turn][DIGEST:], 16) for turn in tree.turn[1:]]
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    # Nodes are made after their parents, so going backwards meets every subtree before its top.
    for node in range(size - 1, 0, -1):
        if node not in keys:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * words[node]
            up = tree.parent[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    above = [tree.parent[node] if node else None for node in range(size)]
    return pd.DataFrame({
        "shard": shard, "open": [n in keys for n in range(size)], "on_first": [n in first for n in range(size)],
        "on_last": [n in last for n in range(size)], "key": [keys.get(n) for n in range(size)],
        "parent_key": [keys.get(up) for up in above], "conv_id": smallest, "depth": depth,
        "parent_conv_id": pd.array([None if up is None or up in keys else smallest[up] for up in above], dtype="Int64"),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "words": words,
        "ends_sha256": [ends.get(n) for n in range(size)]})[NODE_COLUMNS]


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sequences, current, digest = [], None, None
    for batch in batches:
        for path, first, n, ids in batch[["path", "first_id", "n", "ids"]].itertuples(index=False):
            if current and current[0] == path:
                current[1] += n
                digest.update(b"," + ids.encode())
                continue
            if current:
                sequences.append((*current, digest.hexdigest()))
            current, digest = [path, n, first], hashlib.sha256(ids.encode())
    if current:
        sequences.append((*current, digest.hexdigest()))
        yield shard_nodes(sequences, TaskContext.get().partitionId())


def merge_ranges(nodes: pd.DataFrame, shards: int, last_round: bool) -> pd.DataFrame:
    """Merge the open nodes of neighbouring ranges, and finish those that no range outside can share."""
    outer = set(nodes["key"][nodes["on_first"] & (nodes["shard"] == nodes["shard"].min())])
    inner_last = set(nodes["key"][nodes["on_last"] & (nodes["shard"] == nodes["shard"].max())])
    merged = nodes.groupby("key", sort=False).agg(
        {"shard": "min", "parent_key": "first", "conv_id": "min", "depth": "first", "n_convs": "sum", "n_children": "sum",
         "n_leaves": "sum", "saved_tokens": "sum", "words": "first", "ends_sha256": "first"}).reset_index()
    merged["shard"] //= shards
    merged["on_first"], merged["on_last"] = merged["key"].isin(outer), merged["key"].isin(inner_last)
    merged["open"] = False if last_round else merged["on_first"] | merged["on_last"]
    rows = {r["key"]: r for r in merged.sort_values("depth", ascending=False).to_dict("records")}
    for row in rows.values():
        if not row["open"]:
            row["n_leaves"] += not row["n_children"]
            row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
            up = rows.get(row["parent_key"])
            if up:
                up["n_children"] += 1
                up["n_leaves"] += row["n_leaves"]
                up["saved_tokens"] += row["saved_tokens"]
    return pd.DataFrame(list(rows.values())).assign(parent_conv_id=pd.array([None] * len(rows), dtype="Int64"))[NODE_COLUMNS]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = 50_000,
                merged_shards: int = 64) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (``depth`` 0) to whole ones.

    ``turns`` has conv_id, turn, role and text; further columns are left out. ``conversations`` (conv_id)
    may name further conversations, without turns. A node is known by its ``depth`` and its smallest member
    ``conv_id``; ``parent_conv_id`` is that of the node above (null at the root). ``n_convs`` counts the
    conversations that begin so, ``n_children`` the different next turns, ``n_leaves`` the childless
    nodes at or below it. ``saved_tokens`` are the words that need no repeating when every node at or below
    it is held once. ``ends_sha256`` is the hash of the comma-joined ids, ascending, of the conversations that end here.

    Repeated rows are turns of their own. Without conversations the result is empty. A task holds the digests of
    ``shard_rows`` conversations, or of one very long one: about 100 bytes a turn, whatever the length of the texts.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    shards = max(1, -(-paths.count() // shard_rows))
    runs = stored(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .mapInPandas(_runs, "path string, first_id long, n long, ids string"), "equal-conversations")
    nodes = stored(runs.repartitionByRange(shards, "path").sortWithinPartitions("path", "first_id")
                   .mapInPandas(_shards, NODE_SCHEMA), "conversation-nodes")
    finished, still_open = [nodes.where("not open")], nodes.where("open")
    while True:
        last_round = (still_open.agg(F.max("shard")).first()[0] or 0) < merged_shards
        merged = stored(still_open.groupBy(F.floor(F.col("shard") / merged_shards)).applyInPandas(
            lambda group: merge_ranges(group, merged_shards, last_round), NODE_SCHEMA), "merged-nodes")
        finished.append(merged.where("not open"))
        if last_round:
            break
        still_open = merged.where("open")
    inner, *edges = finished
    edge = edges[0]
    for more in edges[1:]:
        edge = edge.unionByName(more)
    tops = edge.select(F.col("key").alias("_key"), F.col("conv_id").alias("_conv_id"))
    return (inner.unionByName(edge).join(bounded_broadcast(tops, tops.count()), F.col("parent_key") == F.col("_key"), "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv_id"))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBER))).select(*RESULT_COLUMNS))
