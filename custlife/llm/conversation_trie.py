"""A prefix trie of conversations: what they share from their first turn on.

Conversations that begin with the same turns can share the work of training on
them or answering them.  Each node of the trie stands for one sequence of first
turns and says how many conversations begin so and how much text they share.

The trie is built as a burst trie:

* Turns become digests, and equal conversations become one row with a count.
* All conversations start in the containers under the root, one for each first
  turn.  A container with more than ``CONTAINER`` different conversations
  bursts: its turns so far become a trie head, with a container for each next
  turn.  One pass over the digests counts all containers of a depth, so there is
  a pass for each depth at which some container is still too large.
* The remaining containers are sorted, each in one task, and swept into nodes:
  a node opens where a conversation leaves the one before it and closes when the
  next one leaves it.  The heads then add up what lies below them.

A container's size is bounded whatever the data: a conversation that occurs a
billion times is one row in it.  A single conversation must fit in a row.
"""

from __future__ import annotations

import hashlib
from itertools import count, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlife.llm.tables import stored

#: Different conversations that a container may hold before it bursts.
CONTAINER = 10_000
#: Conversation ids are written down in stretches of so many possible ids.
STRETCH = 1 << 16

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of ``role`` and ``text``, from a table with a row for each turn.

    Turns are ordered by ``turn``, null first, and ties by role and text.  A
    null role or text becomes empty.  Rows that repeat are turns of their own.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", *text)
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _digested(chats: DataFrame) -> DataFrame:
    """``conv_id``, and for each turn a digest and the bytes of its text."""
    said = F.transform(
        "turns",
        lambda t: F.struct(
            F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))).alias("id"),
            F.octet_length(t["text"]).alias("size"),
        ),
    )
    chats = chats.select("conv_id", said.alias("said"))
    return chats.select("conv_id", F.col("said.id").alias("ids"), F.col("said.size").alias("sizes"))


#: Each different conversation: its turns, how many conversations are equal to it, the smallest id and the digest of all ids.
_ROWS = pa.schema(
    [
        ("ids", pa.list_(pa.binary())),
        ("sizes", pa.list_(pa.int32())),
        ("n_convs", pa.int64()),
        ("conv_id", pa.int64()),
        ("ends_sha256", pa.string()),
    ]
)
_NODES = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in NODE.split(", "))])


def _batched(rows, schema: pa.Schema, size: int = 5000):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _written(batches):
    """One row for each group of equal conversations, from its stretches of ids in order."""

    def groups():
        same, row, digest = None, None, None
        for part in (part for batch in batches for part in batch.to_pylist()):
            if part["same"] != same:
                if row:
                    yield row | {"ends_sha256": digest.hexdigest()}
                same, row, digest = part["same"], part["first"] | {"n_convs": 0}, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part["written"].encode())
            row["n_convs"] += part["n"]
        if row:
            yield row | {"ends_sha256": digest.hexdigest()}

    return _batched(groups(), _ROWS)


def different_conversations(chats: DataFrame) -> DataFrame:
    """One row for each sequence of turns that occurs.

    Ids are written down by stretches of possible ids, so no task holds all ids
    of a frequent conversation; the digest then reads the stretches in order.
    """
    rows = _digested(chats).withColumn("same", F.md5(F.array_join(F.transform("ids", F.hex), "")))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    stretches = rows.groupBy("same", F.floor(F.col("conv_id") / STRETCH).alias("stretch")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("conv_id", "ids", "sizes")).alias("first"), F.array_join(ids, ",").alias("written")
    )
    ordered = stretches.repartition("same").sortWithinPartitions("same", "stretch").select("same", "n", "first", "written")
    return ordered.mapInArrow(_written, "ids array<binary>, sizes array<int>, n_convs long, conv_id long, ends_sha256 string")


def burst(rows: DataFrame, container: int = CONTAINER) -> tuple[DataFrame, list[DataFrame]]:
    """``rows`` with the depth and smallest id of the head they hang under, and the heads of each depth.

    The root is a head whatever its size, and has no row here.
    """
    rows = rows.withColumns({"head_depth": F.lit(0), "head_conv_id": F.lit(rows.agg(F.min("conv_id")).first()[0]).cast("long")})
    heads = []
    for depth in count(1):
        path = F.slice("ids", 1, depth)
        inside = rows.filter((F.col("head_depth") == depth - 1) & (F.size("ids") >= depth))
        large = inside.groupBy(path.alias("path")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.min("head_conv_id").alias("parent_conv_id"),
            F.min(F.element_at("sizes", depth)).alias("size"),
        )
        large = stored(large.filter(F.col("n_rows") > container).drop("n_rows"), "trie_heads")
        if large.isEmpty():
            return rows, heads
        heads.append(large)
        burst_here = large.select(F.col("path").alias("__path"), F.col("conv_id").alias("__conv_id"))
        rows = rows.join(burst_here, path == F.col("__path"), "left").withColumns(
            {
                "head_depth": F.when(F.col("__path").isNotNull(), depth).otherwise(F.col("head_depth")),
                "head_conv_id": F.coalesce("__conv_id", "head_conv_id"),
            }
        )
        rows = rows.drop("__path", "__conv_id")


def _swept(batches):
    """The nodes of sorted containers; ``path`` is that of the head for a container's first node, else null."""

    def nodes():
        # Open nodes from the container's first one down: [size, depth, conv_id, n_convs, n_children, n_leaves, saved, ends, children]
        last, under, opened = [], None, []

        def close(common):
            while opened and opened[-1][1] > common:
                size, depth, conv, n, n_children, n_leaves, saved, ends, children = opened.pop()
                for child in children:
                    yield child | {"parent_conv_id": conv}
                saved, n_leaves = saved + (n - 1) * size, n_leaves or 1
                node = {"conv_id": conv, "depth": depth, "n_convs": n, "n_children": n_children, "n_leaves": n_leaves}
                node |= {"saved_tokens": saved, "ends_sha256": ends}
                if not opened:
                    yield node | under
                    continue
                above = opened[-1]
                above[2:7] = min(above[2], conv), above[3] + n, above[4] + 1, above[5] + n_leaves, above[6] + saved
                above[8].append(node)

        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, head = row["ids"], row["head_depth"]
            common = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, ids)))
            yield from close(common)
            if not opened:
                under = {"parent_conv_id": row["head_conv_id"], "path": ids[:head]}
            for depth in range(max(common, head) + 1, len(ids) + 1):
                opened.append([row["sizes"][depth - 1], depth, row["conv_id"], 0, 0, 0, 0, NO_ENDS, []])
            opened[-1][3], opened[-1][7], last = row["n_convs"], row["ends_sha256"], ids
        yield from close(0)

    return _batched(nodes(), _NODES.append(pa.field("path", pa.list_(pa.binary()))))


def prefix_trie(chats: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row for each node of the trie of ``chats``, a table of ``conv_id`` and ``turns``.

    ``conv_id`` is the node's smallest conversation and ``depth`` its turns;
    ``saved_tokens`` counts the bytes of its subtree's turns that repeat.
    Conversations without turns end at the root, equal ones at the same node.
    A table without conversations has no root.  Each ``conv_id`` occurs once.
    """
    found = stored(different_conversations(chats), "different_conversations")
    rows, heads = burst(found, container)
    containers = rows.filter(F.size("ids") > F.col("head_depth")).repartition(F.slice("ids", F.lit(1), F.col("head_depth") + 1))
    nodes = stored(containers.sortWithinPartitions("ids").mapInArrow(_swept, NODE + ", path array<binary>"), "trie_nodes")

    root = found.agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0")
    upper = root.withColumns({"path": F.array().cast("array<binary>"), "parent_conv_id": F.lit(None).cast("long"), "size": F.lit(0)})
    for head in heads:
        upper = upper.unionByName(head)
    upper = upper.withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))

    # What each container and each inner head adds to all the heads above it.
    added = nodes.filter(F.col("path").isNotNull()).select("path", "n_leaves", F.col("saved_tokens").alias("saved"))
    inner = upper.filter(F.size("path") > 0)
    added = added.unionByName(inner.select(F.slice("path", F.lit(1), F.greatest(F.size("path") - 1, F.lit(0))).alias("path"), F.lit(0).cast("long").alias("n_leaves"), "saved"))
    above = added.select("*", F.explode(F.sequence(F.lit(0), F.size("path"))).alias("above"))
    below = above.groupBy(F.slice("path", F.lit(1), F.col("above")).alias("path")).agg(
        F.count_if(F.col("above") == F.size("path")).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below")
    )
    ends = rows.filter(F.size("ids") == F.col("head_depth")).select(F.col("ids").alias("path"), "ends_sha256")
    upper = upper.join(below, "path", "left").join(ends, "path", "left").select(
        "conv_id",
        F.size("path").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    return nodes.drop("path").unionByName(upper)
