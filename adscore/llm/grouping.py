"""Groups of linked items: connected components, and links found through shared keys.

Nothing here brings an item's or a key's rows together in one task: groups meet only
as minima and counts, and joins back to them can be split where a key is frequent.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscore.sources.storage import scratch_path

#: Spark's setting that deletes a query's shuffle files when it ends, not at some later
#: garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How stored tables are made: rows go to Python in small batches, so that a few thousand
#: long texts are never held at once, on either side. Zstandard keeps stored texts small.
WRITING = {SHUFFLE_CLEANUP: "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.parquet.compression.codec": "zstd"}
#: Keys that a task deals out at once.
KEYS_AT_ONCE = 1 << 19
#: A further round of tests against chosen items pays if the last one linked at least
#: this share of the items that it was about. Only the cost depends on it.
WORTHWHILE = 0.05
#: After so many rounds the rest is compared directly. Only the cost depends on it.
MOST_ROUNDS = 8


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]):
    """Spark settings that hold within a block."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared checkpoint folder and
    read it back: later steps neither recompute it nor depend on any executor. What was
    shuffled for it is deleted at once, as nothing reads that again."""
    return _written(df, scratch_path(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, WRITING):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str):
    """As :func:`stored`, for a table that is only needed within a block: its new folder
    is deleted afterwards."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b).

    Returns (node, component), the component being its smallest node, for every node
    with an edge to another one. Each round links all larger neighbours of a node,
    then all smaller ones, to the smallest of them (the large-star and small-star
    steps), so long chains shrink in a number of rounds that grows with the logarithm
    of their length.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = stored(small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state


def shared_keys(items: DataFrame) -> DataFrame:
    """The rows (key, node) of those keys that several ``items`` (node, keys) have.

    Most keys have one item only. They are dealt out by key in long lists, not as a row
    each, and go before anything is joined. A task keeps one item per key and passes
    the others on, so a frequent key needs no more memory than a rare one. A node may
    come in several rows; some of its repeats may then remain.
    """
    parts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = items.schema["node"].dataType.simpleString()

    def lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def dealt(batches):
        held, n = [], 0

        def out():
            keys = np.concatenate([k for k, _ in held])
            part = (keys.view(np.uint64) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            found, begin = np.unique(part[order], return_index=True)
            ends = np.append(begin, len(keys))
            return pa.RecordBatch.from_arrays([pa.array(found), lists(pa.array(keys[order]), ends),
                                               lists(pa.concat_arrays([x for _, x in held]).take(pa.array(order)), ends)],
                                              names=["part", "keys", "nodes"])

        for batch in batches:
            for start in range(0, len(batch), 1000):
                nodes, keys = batch.slice(start, 1000).columns
                held.append((keys.flatten().to_numpy(), nodes.take(pc.list_parent_indices(keys))))
                n += len(held[-1][0])
                if n >= KEYS_AT_ONCE:
                    yield out()
                    held, n = [], 0
        if n:
            yield out()

    def several(batches):
        # One item of each key so far, and whether it has been passed on.
        keys, nodes, known = np.zeros(0, np.int64), None, np.zeros(0, bool)
        held, n = [], 0

        def out():
            nonlocal keys, nodes, known
            every = np.concatenate([keys, *(k for k, _ in held)])
            of = pa.concat_arrays([*([] if nodes is None else [nodes]), *(x for _, x in held)])
            order = np.argsort(every, kind="stable")
            every, of = every[order], of.take(pa.array(order))
            known = np.concatenate([known, np.zeros(len(every) - len(known), bool)])[order]
            first = np.append(True, every[1:] != every[:-1])
            group, begin = np.cumsum(first) - 1, np.flatnonzero(first)
            other = pc.not_equal(of, of.take(pa.array(begin[group]))).to_numpy(zero_copy_only=False)
            shared = np.bincount(group, other) > 0
            chosen = np.flatnonzero((other | first & shared[group]) & ~known)
            keys, nodes, known = every[begin], of.take(pa.array(begin)), known[begin] | shared
            return pa.RecordBatch.from_arrays([pa.array(every[chosen]), of.take(pa.array(chosen))], names=["key", "node"])

        for batch in batches:
            held.append((batch.column(1).flatten().to_numpy(), batch.column(2).flatten()))
            n += len(held[-1][0])
            if n >= max(KEYS_AT_ONCE, len(keys)):
                yield out()
                held, n = [], 0
        if n:
            yield out()

    packed = items.select("node", "keys").mapInArrow(dealt, f"part int, keys array<long>, nodes array<{kind}>")
    return packed.repartitionById(parts, F.col("part")).mapInArrow(several, f"key long, node {kind}")


def stored_keys(keys: DataFrame, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables for :func:`linked_groups`, stored; of the sketches, those of items with a key."""
    keys = stored(keys, "shared-keys")
    return keys, stored(sketches.join(keys.select("node").distinct(), "node", "left_semi"), "sketches")


def linked_groups(keys: DataFrame, sketches: DataFrame, possible: Callable[[Column, Column], Column],
                  verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the items that ``verify`` links, tested only where they share a key.

    ``keys`` has the rows (key, node) of :func:`shared_keys`, ``sketches`` a row (node,
    sketch) for each item; :func:`stored_keys` stores both. ``possible`` says of two sketches whether their items may be
    linked; it must never deny a link. ``verify`` takes distinct possible pairs (a, b)
    and returns those that are linked. The result has (node, component) for every item
    with a link.

    All pairs of a frequent key would grow with the square of its items. Instead each
    item is first tested against one item of its key, which joins most items of a
    group of copies. That one item is then done with for this key. Further rounds choose
    other items while that still pays. What then shares a key but not a component is
    compared by sketch, and verified where possible, so that no link between two
    components is missed.

    Items that are much alike share many keys. Of keys with the same items, told by sums
    of their hashes, one is enough.
    """
    spans = keys.groupBy("key").agg(
        F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("n"),
        F.sum(F.xxhash64("node").bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(F.xxhash64("node"), 32)).alias("high"))
    spans = stored(spans.where("a <> b").groupBy("a", "b", "n", "low", "high").agg(F.min("key").alias("key")), "key-spans")
    large = stored(keys.join(spans.where("n > 2").select("key", "a"), "key"), "large-keys")
    pairs = spans.where("n = 2").select("a", "b").union(large.where("node <> a").select("a", "node"))
    large = large.where("node <> a").select("key", "node")

    def tested(pairs: DataFrame) -> DataFrame:
        both = (pairs.distinct().join(sketches.toDF("a", "_of_a"), "a").join(sketches.toDF("b", "_of_b"), "b"))
        return stored(verify(both.where(possible(F.col("_of_a"), F.col("_of_b"))).select("a", "b")), "links")

    links = tested(pairs)
    groups = components(links)
    turn, pays = 1, True
    while True:
        rest = (large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        hubs = (rest.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                        F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "component")).alias("hub"))
                .where("lo <> hi").select("key", "hub.node", "hub.component").toDF("key", "hub", "hub_component"))
        rest = stored(rest.join(hubs, "key"), "open-keys")
        if rest.isEmpty():
            return groups
        if not pays or turn > MOST_ROUNDS:
            break
        large = rest.where("node <> hub").select("key", "node")
        found = tested(rest.where("component <> hub_component").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))
        n = found.count()
        if n:
            links = links.union(found)
            groups = components(links)
        turn, pays = turn + 1, n >= WORTHWHILE * rest.select("node").distinct().count()
    sides = rest.select("key", "node", "component").join(sketches, "node").select("node", "key", "component", "sketch")
    left, right = sides.toDF("a", "key", "of_a", "_of_a"), sides.toDF("b", "key", "of_b", "_of_b")
    apart = (F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")) & possible(F.col("_of_a"), F.col("_of_b"))
    pairs = left.join(right, "key").where(apart).select("a", "b").distinct()
    return components(links.union(verify(pairs)))
