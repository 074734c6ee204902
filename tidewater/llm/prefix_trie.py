"""Prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns.  Its digest is the exclusive or
of hashes of its turns, each taken together with the turn's depth, so digests
of long conversations can be put together from parts.

Numbers that belong to a whole subtree are added up in shards of conversations.
Each shard enumerates its distinct digests, gives each a slot of a minimal
perfect hash table, scatters the values into flat arrays and adds every node to
its parent's slot, the deepest first.  Sums of the same node from several shards
are then added, so no shard needs a whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.rows import whole_text
from tidewater.llm.sequences import numbered

#: Turns of a conversation that are taken together, and rows that make up a node table.
SEGMENT = 50_000
TABLE_ROWS = 1_000_000
#: Conversation ids whose decimal form is joined before hashing.
ID_RANGE = 10_000

NODE = ["a", "b"]  # the two halves of a digest
PARENT = ["up_a", "up_b"]
KEY = np.dtype([("a", np.int64), ("b", np.int64)])


class NodeTable:
    """A minimal perfect hash of distinct digests: each has its own slot, and no slot is empty.

    A digest gets its slot in the first round in which no other digest left
    falls on the same place; those that collide go on to the next round.
    """

    def __init__(self, keys: np.ndarray):
        self.rounds: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.keys = np.empty(len(keys), KEY)
        first = 0
        while len(keys):
            places = self.places(keys, len(self.rounds), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            slots = first + np.cumsum(alone) - 1
            settled = alone[places]
            self.keys[slots[places[settled]]] = keys[settled]
            self.rounds.append((2 * len(keys), alone, slots))
            first += int(settled.sum())
            keys = keys[~settled]

    @staticmethod
    def places(keys: np.ndarray, turn: int, size: int) -> np.ndarray:
        mixed = keys["a"].astype(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for other in (keys["b"].astype(np.uint64), np.uint64(turn)):
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB) + other
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, checked against the digest kept there; -1 for unknown ones."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for turn, (size, alone, slots) in enumerate(self.rounds):
            places = self.places(keys[left], turn, size)
            hit = alone[places]
            found[left[hit]] = slots[places[hit]]
            left = left[~hit]
        found[(found >= 0) & (self.keys[found] != keys)] = -1
        return found


def keys_of(rows: pa.Table, names: list[str]) -> np.ndarray:
    keys = np.empty(len(rows), KEY)
    for field, name in zip(KEY.names, names):
        keys[field] = rows[name].to_numpy()
    return keys


def subtree_sums(rows: pa.Table, segment: int) -> pa.RecordBatch:
    """Sums of ``leaves`` and ``saved`` over the subtrees that the paths in ``rows`` span within a segment."""
    own = keys_of(rows, NODE)
    nodes, first = np.unique(own, return_index=True)
    table = NodeTable(nodes)
    slot = table.slots(nodes)
    parent, depth = np.full(len(nodes), -1), np.empty(len(nodes), np.int64)
    parent[slot] = table.slots(keys_of(rows, PARENT)[first])
    depth[slot] = rows["depth"].to_numpy()[first]
    values = np.zeros((2, len(nodes)), np.int64)
    at = table.slots(own)
    for sums, name in zip(values, ("leaves", "saved")):
        np.add.at(sums, at, rows[name].to_numpy())
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[depth[level] % segment > 0]  # the first node of a segment ends it, as the root does
        for sums in values:
            np.add.at(sums, parent[level], sums[level])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(table.keys[f])) for f in KEY.names] + [pa.array(v) for v in values],
        [*NODE, "leaves", "saved"],
    )


def sums_of_shards(
    batches: Iterator[pa.RecordBatch], segment: int, table_rows: int
) -> Iterator[pa.RecordBatch]:
    """``subtree_sums`` of rows sorted by conversation and segment, some ``table_rows`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= table_rows:
            rows = pa.Table.from_batches(held)
            path = [rows[c].to_numpy() for c in ("conv_id", "segment")]
            borders = np.flatnonzero((np.diff(path[0]) != 0) | (np.diff(path[1]) != 0))
            cut = int(borders[-1]) + 1 if len(borders) else 0  # the last path may go on
            if cut:
                yield subtree_sums(rows[:cut], segment)
            held = rows[cut:].to_batches()
    if sum(map(len, held)):
        yield subtree_sums(pa.Table.from_batches(held), segment)


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ``ids``, joined by commas; its rows follow one another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*[batch[name].to_pylist() for name in (*NODE, "ids")]):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield digest_rows(done)
    if node:
        yield digest_rows([(*node, digest.hexdigest())])


def digest_rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*done) if done else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], [*NODE, "ends_sha256"]
    )


def turn_paths(turns: DataFrame, conversations: DataFrame, segment: int) -> DataFrame:
    """Every conversation's path through the trie: one row per prefix, the empty one included."""
    said = whole_text("text")
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.sha2(F.concat(F.length(whole_text("role")).cast("string"), F.lit(":"), whole_text("role"), said), 256).alias("said"),
        F.octet_length(said).cast("long").alias("n_bytes"),
    ).filter("conv_id IS NOT NULL")
    placed = numbered(turns, "conv_id", [F.col("turn").asc_nulls_first(), F.col("said")], "depth", "turns")
    placed = placed.withColumn("depth", F.col("depth") + 1)
    placed = placed.select(
        "conv_id", "depth", "turns", "n_bytes", "said", F.expr(f"depth div {segment}").alias("segment"),
        F.xxhash64("depth", "said").alias("x"), F.xxhash64("said", "depth").alias("y"),
    )
    # Digests of a segment start from the turns of earlier segments.
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("conv_id", "segment").agg(F.bit_xor("x").alias("x0"), F.bit_xor("y").alias("y0"))
    starts = starts.select(
        "conv_id", "segment", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("x0", "y0")]
    )
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth")
    digests = [F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")) for c in ("x", "y")]
    paths = placed.join(starts, ["conv_id", "segment"]).select(
        "conv_id", "segment", "depth", "turns", "n_bytes", digests[0].alias("a"), digests[1].alias("b"), "x", "y"
    )
    paths = paths.withColumns({"up_a": F.col("a").bitwiseXOR(F.col("x")), "up_b": F.col("b").bitwiseXOR(F.col("y"))})
    paths = paths.withColumn("ends", F.col("depth") == F.col("turns"))
    lengths = placed.filter("depth = 1").select("conv_id", "turns")
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
    zero = F.lit(0).cast("long")
    roots = known.join(lengths, "conv_id", "full_outer").select(
        "conv_id", *[zero.alias(c) for c in ("segment", "depth", "n_bytes", *NODE, *PARENT)], F.col("turns").isNull().alias("ends")
    )
    return roots.unionByName(paths.drop("turns", "x", "y"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, segment: int = SEGMENT, table_rows: int = TABLE_ROWS
) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    * ``conv_id``: the smallest conversation that starts with the node; the
      node's last turn is turn number ``depth`` of that conversation;
    * ``depth``: its number of turns; the root has none;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that start with
      it, children, and childless nodes of its subtree;
    * ``saved_tokens``: UTF-8 bytes of last turns that needn't be stored or
      computed again, over the subtree: one less than ``n_convs`` times;
    * ``ends_sha256``: digest of the ids of conversations that end there,
      ascending, joined by commas.

    Turns count in order of ``turn``, null first; equal ones in an order that
    depends on their content only.  A null role or text is an empty one, and a
    repeated row is a turn of its own.  Rows without a ``conv_id`` are left out.
    ``conversations`` may name conversations that have no turns; they end at the
    root.  Without any conversation there are no nodes.  Other columns are
    ignored.  ``segment`` and ``table_rows`` bound what a task holds at once, not
    the result.
    """
    paths = turn_paths(turns, turns if conversations is None else conversations, segment).checkpoint()
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        *[F.max(c).alias(c) for c in ("depth", "n_bytes", *PARENT)],
        # Equal digests must stand for equal turns after equal parents.
        *[F.min(c).alias(f"least_{c}") for c in ("depth", "n_bytes", *PARENT)],
    )
    differ = " OR ".join(f"{c} <> least_{c}" for c in ("depth", "n_bytes", *PARENT))
    nodes = nodes.withColumn("depth", F.expr(f"IF({differ}, raise_error('two nodes share a digest'), depth)"))
    nodes = nodes.drop(*[f"least_{c}" for c in ("depth", "n_bytes", *PARENT)]).checkpoint()

    # A node's own values stand on the path of its smallest conversation.
    own = nodes.select(
        "conv_id", F.expr(f"depth div {segment}").alias("segment"), "depth", *NODE, *PARENT,
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
    )
    # What lies deeper than a segment counts for the last node of the segment.
    later = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(1, Window.unboundedFollowing)
    totals = own.groupBy("conv_id", "segment").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    every = paths.groupBy("conv_id", "segment").agg(
        F.max_by(F.struct("depth", *NODE, *PARENT), "depth").alias("last")
    )
    deeper = (
        every.join(totals, ["conv_id", "segment"], "left")
        .select("conv_id", "segment", "last.*", *[F.sum(c).over(later).alias(c) for c in ("leaves", "saved")])
        .filter("leaves IS NOT NULL")
    )
    zero = F.lit(0).cast("long")
    plain = paths.select("conv_id", "segment", "depth", *NODE, *PARENT, zero.alias("leaves"), zero.alias("saved"))
    shards = plain.unionByName(own).unionByName(deeper)
    shards = shards.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment")
    sums = shards.mapInArrow(lambda rows: sums_of_shards(rows, segment, table_rows), "a long, b long, leaves long, saved long")
    sums = sums.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    ends = (
        paths.filter("ends")
        .groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition(*NODE)
        .sortWithinPartitions(*NODE, "range")
        .select(*NODE, "ids")
        .mapInArrow(joined_digests, "a long, b long, ends_sha256 string")
    )
    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE)], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, NODE)
        .join(children, NODE, "left")
        .join(ends, NODE, "left")
        .join(parents, PARENT)
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
