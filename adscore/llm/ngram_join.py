"""Groups of near-identical documents: an exact Jaccard self-join of word shingles.

Two documents link when their sets of distinct shingles overlap by at least a given
share. Candidates come from prefixes of the sets in one common order, rare shingles
first: linked sets must share shingles within their prefixes. A rare shingle is
indexed alone. Shingles of frequent classes would bring many unrelated documents
together, so they are indexed only as pairs. All pairs of a long text would be too
many: its frequent shingles are dealt into hash groups, and the prefix is extended until
linked sets share more of them than there are groups. Two of these then lie in one group,
so pairs within groups suffice, and their number stays in proportion to the text.
Of the candidates, those go whose parity
bitmaps differ in more bits than linked sets can have different shingles; the others
are verified on the full sets. So the links are exactly those of a comparison of all
documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import linked_groups, shared_keys, stored, stored_keys
from adscore.llm.word_hashes import batches, byte_codes, mix, shingles

CLASSES = 1 << 16
#: The least number of bits in the parity bitmap of a set.
LEAST_BITS = 512
#: Texts whose index rows or sets a task holds at once.
TEXTS_AT_ONCE = 1 << 10


def _classes(sets: np.ndarray) -> np.ndarray:
    return (sets >> np.uint64(48)).astype(np.int64)


def shingle_sets(column: pa.Array, size: int):
    """The sorted set of shingle hashes of each text."""
    for words in batches(column, byte_codes()):
        yield np.unique(shingles(words, size))


def class_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall into each of the fixed hash classes."""
    def count(parts):
        total = np.zeros(CLASSES, np.int64)
        for part in parts:
            for found in shingle_sets(part.column(0), size):
                np.add.at(total, _classes(found), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])],
                                         names=["class", "n"])

    rows = texts.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n")).collect()
    total = np.zeros(CLASSES, np.int64)
    for index, n in rows:
        total[index] = n
    return total


def prefix_keys(found: np.ndarray, counts: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of one shingle set: each rare shingle of the prefix is a key, and so
    is each pair of frequent ones of the extended prefix that lie in one hash group.

    Rare shingles come first in the order, so if linked sets share any, they share one
    within the plain prefix. The number of groups is a power of two that follows from the
    set's size. For linked sets it differs by a factor of two at most, so each set uses
    half its number: groups then hold all pairs that the other set may look for.
    """
    n = len(found)
    if n < 2:
        return found[:0]  # links only to equal sets
    classes = _classes(found)
    spare = (100 - percent) * n // 100
    groups = 1 << max(spare.bit_length() - 1, 0)
    order = np.lexsort((found, counts[classes]))[:spare + groups + 1]
    often = frequent[classes[order]]
    common = found[order[often]]
    group = common & np.uint64(max(groups // 2, 1) - 1)
    sort = np.lexsort((common, group))
    common, group = common[sort], group[sort]
    keys = [found[order[:spare + 1][~often[:spare + 1]]]]
    for step in range(1, len(common)):
        together = group[step:] == group[:-step]
        if not together.any():
            break
        keys.append(mix(common[:-step][together] * np.uint64(3) + common[step:][together]))
    return np.concatenate(keys)


def parity_bitmap(found: np.ndarray) -> np.ndarray:
    """Bits that say of each hash class whether an odd number of the set's shingles lies
    in it. There are at least as many classes as shingles, their number a power of two.
    Two sets differ by at least as many shingles as bits."""
    size = max(LEAST_BITS, 1 << (len(found) - 1).bit_length() if len(found) else 0)
    odd = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def folded_bitmap(bitmap: np.ndarray) -> np.ndarray:
    """A parity bitmap folded to the least number of bits."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, LEAST_BITS // 64), axis=0)


def different_bits(a: Column, b: Column) -> Column:
    """In how many bits two bitmaps differ; of two sizes, the larger one is folded."""
    def folded(x, other):
        half = (F.size(x) / 2).cast("int")
        return F.when(F.size(x) > F.size(other), F.transform(F.slice(x, 1, half), lambda low, i: low.bitwiseXOR(x[half + i]))).otherwise(x)

    bits = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``percent`` must be above 50. Words are separated by ASCII white space and A-Z count
    as a-z. A text with fewer than ``size`` words has its whole word sequence as its only shingle. Returns one
    row per input row: ``id_column``, n_shingles, and component_id, the smallest id
    reachable by links. A null, empty or blank text has no shingles and links with
    nothing. Rows that repeat an id count as one document with several texts; rows
    with a null id link with nothing and have a null component. Other columns are
    ignored.
    """
    if percent <= 50:
        raise ValueError("percent must be above 50")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = class_counts(texts, size)
    frequent = counts > 1.5 * counts.mean() + 50

    def index(parts):
        for part in (some.slice(start, TEXTS_AT_ONCE) for some in parts for start in range(0, len(some), TEXTS_AT_ONCE)):
            sizes, marks, keys, parity = [], [], [], []
            for found in shingle_sets(part.column(1), size):
                sizes.append(len(found))
                marks.append(mix(np.array([found.sum(), np.bitwise_xor.reduce(mix(found))], np.uint64)).tobytes()
                             if len(found) else None)
                parity.append(parity_bitmap(found))
                keys.append(prefix_keys(found, counts, frequent, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            short = [folded_bitmap(bits) for bits in parity]
            long = [bits if len(bits) > LEAST_BITS // 64 else None for bits in parity]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                                              lists, pa.array(short, pa.list_(pa.int64())), pa.array(long, pa.list_(pa.int64()))],
                                             names=["id", "n_shingles", "mark", "keys", "parity", "long_parity"])

    kind = texts.schema["id"].dataType.simpleString()
    indexed = stored(texts.mapInArrow(index, f"id {kind}, n_shingles long, mark binary, keys array<long>, parity array<long>, long_parity array<long>"), "shingle-index")
    same = stored(indexed.where("mark is not null and id is not null").groupBy("mark").agg(F.min("id").alias("same")), "equal-sets")
    nodes = indexed.join(same.select(F.col("same").alias("id")).distinct(), "id", "left_semi")
    # Equal sets count as one item here, so the lists of keys need no join with their ids.
    of_sets = indexed.where("mark is not null and id is not null").select(F.xxhash64("mark").alias("node"), "keys")
    keys = (shared_keys(of_sets).withColumnRenamed("node", "set")
            .join(same.select(F.xxhash64("mark").alias("set"), F.col("same").alias("node")), "set").select("key", "node"))
    sketches = nodes.select(F.col("id").alias("node"), F.struct(
        "n_shingles", *[F.col("parity")[i].alias(f"p{i}") for i in range(LEAST_BITS // 64)], "long_parity").alias("sketch"))

    def possible(a, b):
        n, m = a["n_shingles"], b["n_shingles"]
        # The sets have n + m - 2 * shared different shingles; linked, (100 + percent) * shared >= percent * (n + m).
        few = lambda different: (100 + percent) * different <= (100 - percent) * (n + m)
        folded = sum(F.bit_count(a[f"p{i}"].bitwiseXOR(b[f"p{i}"])) for i in range(LEAST_BITS // 64))
        both_long = a["long_parity"].isNotNull() & b["long_parity"].isNotNull()
        return ((100 * F.least(n, m) >= percent * F.greatest(n, m)) & few(folded)
                & F.when(both_long, few(different_bits(a["long_parity"], b["long_parity"]))).otherwise(True))

    def verify(pairs):
        pairs = stored(pairs, "pairs")
        sets = _sets_of(texts, pairs, size, kind)
        both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                .where(100 * F.least(F.size("set_a"), F.size("set_b")) >= percent * F.greatest(F.size("set_a"), F.size("set_b")))
                .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
        return both.where(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select("a", "b")

    groups = linked_groups(*stored_keys(keys, sketches), possible, verify)
    of_mark = (same.join(groups.withColumnRenamed("node", "same"), "same", "left")
               .select("mark", F.coalesce("component", "same").alias("component_id")))
    return (indexed.join(of_mark, "mark", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _sets_of(texts: DataFrame, pairs: DataFrame, size: int, kind: str) -> DataFrame:
    """The full shingle sets of the documents that occur in ``pairs``. Half of each
    hash tells the shingles of two documents apart and halves what is moved."""
    def full(parts):
        for part in (some.slice(start, TEXTS_AT_ONCE) for some in parts for start in range(0, len(some), TEXTS_AT_ONCE)):
            sets = [(found >> np.uint64(32)).astype(np.uint32).view(np.int32) for found in shingle_sets(part.column(1), size)]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *sets])))],
                names=["id", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return texts.join(wanted, "id", "left_semi").mapInArrow(full, f"id {kind}, shingles array<int>")
