"""Near-duplicate embeddings: all pairs of vectors of one label by cosine similarity.

The vectors of a label are dealt to blocks, and each pair of blocks, a tile, is one small
task of its own, so that a label with a large part of all vectors is spread over many.
In a tile, vectors rounded to 8-bit numbers are multiplied first. How far rounding can
shift a cosine follows from what it took off each vector, so most pairs are decided there;
only those too close to the limit are computed again in double precision. A tile returns
a row per linked vector, never its pairs: how many links it has, and one vector of its
group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import components
from adscore.sources.storage import stored

#: Vectors of a block. A tile holds a matrix of one byte for each pair of its vectors.
BLOCK = 4096
#: Vectors whose products are computed at once.
STRIP = 512
#: So many products of two 8-bit numbers add up without rounding in a 32-bit float.
EXACT = 2 ** 24 // 127 ** 2


def unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column, all of one length, scaled to length 1."""
    x = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small entries stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the worth of one step for each vector, and the length
    of what rounding took off it."""
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1)


def linked(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors of ``left`` and ``right`` have a cosine of at least ``least``.

    With u = u' + e and v = v' + f, the products u.v and u'.v' differ by at most
    |e| |v| + |f| |u'|, where |v| is 1 and |u'| at most 1 + |e|.
    """
    (a, a_step, a_off), (b, b_step, b_off) = quantised(left), quantised(right)
    out = np.empty((len(a), len(b)), dtype=bool)
    for start in range(0, len(a), STRIP):
        rows = slice(start, start + STRIP)
        dots = np.zeros((len(a[rows]), len(b)))
        for at in range(0, a.shape[1], EXACT):
            part = slice(at, at + EXACT)
            dots += a[rows, part].astype(np.float32) @ b[:, part].astype(np.float32).T
        rough = dots * a_step[rows, None] * b_step
        slack = a_off[rows, None] + b_off * (1 + a_off[rows, None]) + 1e-12
        out[rows] = rough >= least + slack
        i, j = np.nonzero(np.abs(rough - least) < slack)
        for some in range(0, len(i), STRIP * 64):
            x, y = i[some:some + STRIP * 64], j[some:some + STRIP * 64]
            out[start + x, y] = np.einsum("ij,ij->i", left[start + x], right[y]) >= least
    return out


def group_roots(links: np.ndarray) -> np.ndarray:
    """For each row and then each column of ``links``, the first member of its connected
    group, counting columns after rows."""
    rows, columns = links.shape
    root = np.arange(rows + columns)
    row_open, column_open = links.any(axis=1), links.any(axis=0)
    for first in np.flatnonzero(row_open):
        found = np.array([first]) if row_open[first] else np.array([], dtype=int)
        while len(found):
            row_open[found] = False
            root[found] = first
            reached = np.flatnonzero(links[found].any(axis=0) & column_open)
            column_open[reached] = False
            root[rows + reached] = first
            found = np.flatnonzero(links[:, reached].any(axis=1) & row_open)
    return root


def near_vectors(vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id",
                 column: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least`` (above 0).

    Returns per row: the id, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links, its own included) and ``kept``, true for the row
    whose id that is. Other columns are not used.

    Vectors that are null, empty, zero or hold an entry that is null or not finite, and
    those without a label, are linked with nothing, as are vectors of different lengths.
    Repeated rows link with each other. Null ids rank after all others.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(column).alias("vector"))
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda c: c != 0), F.lit(False))
    # Equal vectors count as one with so many copies: a large group of them costs no products.
    distinct = stored(rows.where(usable).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sized = distinct.withColumn("size", F.size("vector"))
    blocks = sized.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = sized.join(blocks, ["label", "size"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    tiles = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "size", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                     "own", "node", "copies", "vector"))

    def tile(table: pa.Table) -> pa.Table:
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        left, right, unit = own == a, own == b, unit_vectors(table["vector"])
        found = linked(unit[left], unit[right], least)
        if a == b:
            np.fill_diagonal(found, False)
            n = np.einsum("ij,j->i", found, copies)
            np.fill_diagonal(found, True)  # the row and the column of a vector are one
            root = node[group_roots(found)[:len(node)]]
        else:
            n = np.concatenate([np.einsum("ij,j->i", found, copies[right]), np.einsum("ij,i->j", found, copies[left])])
            node = np.concatenate([node[left], node[right]])
            root = node[group_roots(found)]
        return pa.table({"node": node[n > 0], "root": root[n > 0], "n": n[n > 0]})

    found = stored(tiles.groupBy("label", "size", "a", "b").applyInArrow(tile, "node long, root long, n long"), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = distinct.select("node", "first").join(groups, "node")
    firsts = members.groupBy("component").agg(F.min("first").alias("group_first"))
    known = (distinct.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
             .join(members.join(firsts, "component").select("node", "group_first"), "node", "left")
             .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("group_first", "first").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
