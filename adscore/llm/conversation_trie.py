"""The trie of conversation openings: which turns conversations share from their start.

Each conversation becomes a row with its first turns in columns. A ROLLUP over these
columns then aggregates all prefixes together. Conversations that go on are
continued in a further block of columns, keyed by the node where the block before left
them, unless no other conversation came that far: from there on they share nothing.
Sums over subtrees are a second ROLLUP, over the nodes, from the last block to the first.

A node is named by the smallest of its conversations and its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscore.sources.storage import stored

#: Turns of a block, each a column of the ROLLUP.
WIDTH = 8
#: Ids of one range of this length are joined to one piece of text before hashing.
ID_RANGE = 65_536

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def numbered(rows: DataFrame, key: str, order: list) -> DataFrame:
    """Add ``position``: the place of each row among those of its ``key``, from 1.

    All rows are sorted over all tasks, so a key with many rows is spread over several,
    and what the tasks before hold of the key is added to the place within the task.
    """
    ordered = stored(rows.orderBy(key, *order).withColumn("_id", F.monotonically_increasing_id()), "ordered-rows")
    # monotonically_increasing_id keeps the partition number above the lower 33 bits
    ordered = ordered.withColumn("_part", F.shiftright("_id", 33))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy(key, "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
              .select(key, "_part", (F.col("_first") - 1 - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_zero")))
    return ordered.join(starts, [key, "_part"]).select(*rows.columns, (F.col("_id") - F.col("_zero")).alias("position"))


def rolled_up(rows: DataFrame, width: int, sums: str) -> DataFrame:
    """``sums`` for each prefix of ``path`` among the rows of one ``prior``: the columns
    prior, path and level (the length of the prefix, from 0), then the sums."""
    turns = [f"t{i}" for i in range(width)]
    flat = rows.select("*", *[F.get("path", F.lit(i)).alias(t) for i, t in enumerate(turns)])
    found = rows.sparkSession.sql(
        f"SELECT prior, array({', '.join(turns)}) AS turns, {width} - bit_count(grouping_id()) AS level, {sums} "
        f"FROM {{flat}} GROUP BY prior, ROLLUP({', '.join(turns)})", flat=flat)
    # Beyond the end of a path its columns are null: such groups repeat the one of the whole path.
    return (found.where("level = 0 OR turns[level - 1] IS NOT NULL")
            .withColumn("path", F.slice("turns", F.lit(1), F.col("level"))).drop("turns"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node (node, depth, conv), ascending and joined
    by commas. Memory does not grow with the number of ids at a node."""
    pieces = (ends.groupBy("node", "depth", F.floor(F.col("conv") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
              .repartition("node", "depth").sortWithinPartitions("node", "depth", "range"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((*last, digest.hexdigest()))
                last, digest = (node, depth), hashlib.sha256(ids.encode())
            yield from batched(done)
        if last is not None:
            yield from batched([(*last, digest.hexdigest())])

    def batched(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["conv_id", "depth", "ends_sha256"])

    return pieces.mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """All distinct openings of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns a row per node, a distinct sequence of the first ``depth`` turns: ``conv_id``,
    the smallest conversation that starts with it; ``parent_conv_id``, that of the node one
    turn shorter (null for the root, which has no turns); ``n_convs`` that start with it;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree, itself
    included; ``saved_tokens``, the characters that storing each node's last text once
    saves in its subtree; ``ends_sha256``, a digest of the ids of the conversations that
    have just these turns.

    ``conversations`` names (conv_id) further ones that may have no turns. Turns are
    ordered by ``turn``, null first, then by role and a digest of the text; repeated
    rows are repeated turns. Null roles and texts are empty. Rows without a conv_id are
    left out, other columns not used. Without conversations there are no nodes.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"),
        F.struct(F.unhex(F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"))).alias("digest"),
                 F.length(text).alias("chars")).alias("said"))
    placed = stored(numbered(known, "conv", [F.asc_nulls_first("turn"), "role", "said"]).select("conv", "position", "said"), "turns")
    rows = placed
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv")).distinct(),
                                allowMissingColumns=True)
    root = rows.agg(F.min("conv")).first()[0]
    rows = rows.withColumns({"prior": F.lit(root).cast("long"), "length": F.lit(None).cast("long")})
    blocks, ends, tails, start = [], [], [], 0
    while True:
        inside = F.col("position").between(start + 1, start + width)
        paths = stored(rows.groupBy("conv", "prior").agg(
            F.coalesce(F.max("length"), F.max("position"), F.lit(0)).alias("length"),
            F.sort_array(F.collect_list(F.when(inside, F.struct("position", "said")))).alias("path"))
            .withColumn("path", F.col("path.said")), "openings")
        nodes = stored(rolled_up(paths, width, "min(conv) AS conv, count(*) AS n_convs, max(length) AS longest")
                       .where(F.lit(start == 0) | (F.col("level") > 0)), "openings-nodes")
        blocks.append((start, nodes))
        at = stored(paths.join(nodes.select("prior", "path", F.col("conv").alias("node"), "n_convs"), ["prior", "path"])
                    .select("conv", "length", "node", "n_convs"), "openings-members")
        ends.append(at.where(F.col("length") <= start + width).select("node", F.col("length").alias("depth"), "conv"))
        start += width
        longer = at.where(F.col("length") > start)
        tails.append(placed.where(F.col("position") > start).join(longer.where("n_convs = 1").select("conv", "length"), "conv"))
        rows = (placed.where(F.col("position") > start)
                .join(longer.where("n_convs > 1").select("conv", F.col("node").alias("prior"), "length"), "conv"))
        if longer.where("n_convs > 1").isEmpty():
            break

    found, below = [], None
    for start, nodes in reversed(blocks):
        # A single conversation that goes on adds a leaf at its end, and one child here.
        alone = (F.col("level") == width) & (F.col("n_convs") == 1) & (F.col("longest") > start + width)
        own = nodes.withColumns({"leaves": (alone | (F.col("longest") == start + F.col("level"))).cast("long"),
                                 "children": alone.cast("long"),
                                 "saved": F.when(F.col("level") > 0, (F.col("n_convs") - 1) * F.element_at("path", -1)["chars"]).otherwise(0)})
        if below is not None:
            deeper = below.select(F.col("prior").alias("conv"), F.lit(width).alias("level"), F.col("leaves").alias("_leaves"),
                                  F.col("children").alias("_children"), F.col("saved").alias("_saved"))
            own = own.join(deeper, ["conv", "level"], "left").withColumns(
                {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in ("leaves", "children", "saved")})
        by_level = ", ".join(f"count_if(level = {i})" for i in range(1, width + 1))
        summed = stored(rolled_up(own.drop("_leaves", "_children", "_saved"), width,
                                  "min(conv) AS conv, max(n_convs) AS n_convs, sum(leaves) AS leaves, sum(saved) AS saved, "
                                  f"array({by_level}, sum(children)) AS counts")
                        .withColumn("children", F.get("counts", F.col("level"))).drop("counts"), "openings-sums")
        below = summed.where("level = 0")
        parents = summed.where("level > 0").select("prior", F.col("path").alias("upper"), F.col("conv").alias("parent"))
        inner = summed.withColumn("upper", F.slice("path", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0)))).join(
            parents, ["prior", "upper"], "left")
        found.append(inner.where(F.lit(start == 0) | (F.col("level") > 0)).select(
            F.col("conv").alias("conv_id"), (F.col("level") + start).cast("long").alias("depth"),
            F.when(F.col("level") > 0, F.coalesce("parent", "prior")).alias("parent_conv_id"),
            "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")))
    one = F.lit(1).cast("long")
    for tail in tails:
        found.append(tail.select(F.col("conv").alias("conv_id"), F.col("position").alias("depth"), F.col("conv").alias("parent_conv_id"),
                                 one.alias("n_convs"), (F.col("position") < F.col("length")).cast("long").alias("n_children"),
                                 one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")))
        ends.append(tail.where("position = length").select(F.col("conv").alias("node"), F.col("length").alias("depth"), "conv"))
    nodes, ended = found[0], ends[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    for more in ends[1:]:
        ended = ended.unionByName(more)
    return (nodes.join(end_digests(ended), ["conv_id", "depth"], "left")
            .select(*NODE, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
