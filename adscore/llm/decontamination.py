"""Finding benchmark items inside documents, exact or slightly changed.

Each document is searched with windows as long as the items. A window can only match
if most of its five-word shingles occur in items of its length, which a small bit
table tells; the other windows need no fingerprint. The windows left are compared with
the items by SimHash. Its 64 bits are indexed as four blocks: of two fingerprints that
differ in at most 11 bits, some block differs in at most two, and items are listed
under all values that near. So the index yields every item within the radius. The
weighted overlap of the shingles then decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import stored
from adscore.llm.word_hashes import PUNCTUATION, WHITE_SPACE, batches, byte_codes, mix, shingles

RADIUS = 11
#: Size of the bit table of benchmark shingles; it bounds what every task receives.
TABLE_BITS = 24
_CODES = byte_codes(WHITE_SPACE + PUNCTUATION)


def _of_length(found: np.ndarray, length: int) -> np.ndarray:
    """Shingle hashes made specific to items of ``length`` words."""
    return mix(found + np.uint64(length * 0x632BE59BD9B4E019 % (1 << 64)))


def _weighted(found: np.ndarray) -> np.ndarray:
    """Shingles with each repeat made distinct, so that the overlap of two such sets
    counts a shingle as often as both have it."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    repeat = np.arange(len(found)) - np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
    return mix(ranked + repeat.astype(np.uint64))


def simhash(words: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """The 64-bit SimHash of the ``length`` words from each of ``begin``."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    ones = sums[begin + length] - sums[begin]
    return np.packbits(2 * ones > length, axis=1).view(np.int64).ravel()


def _items(benchmark: DataFrame, size: int) -> DataFrame:
    def read(parts):
        for part in parts:
            rows = [(i, words) for i, words in enumerate(batches(part.column(1), _CODES)) if len(words)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array([i for i, _ in rows], pa.int64())), pa.array([len(w) for _, w in rows], pa.int32()),
                 pa.array([int(simhash(w, np.zeros(1, np.int64), len(w))[0]) for _, w in rows], pa.int64()),
                 pa.array([_weighted(shingles(w, size)).view(np.int64) for _, w in rows], pa.list_(pa.int64())),
                 pa.array([np.concatenate([shingles(w, size), _of_length(shingles(w, size), len(w))]).view(np.int64) for _, w in rows], pa.list_(pa.int64()))],
                names=["item", "length", "mark", "shingles", "bits"])

    kind = benchmark.schema["item"].dataType.simpleString()
    return benchmark.mapInArrow(read, f"item {kind}, length int, mark long, shingles array<long>, bits array<long>")


def _bit_table(items: DataFrame) -> np.ndarray:
    """One bit for each value of the top bits of the items' shingle hashes. It reaches
    the driver as 64-bit words, of which there are at most 2^(TABLE_BITS - 6)."""
    words = (items.select(F.explode("bits").alias("bit")).select(F.shiftrightunsigned("bit", 64 - TABLE_BITS).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).collect())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for word, bits in words:
        table[word] = bits
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text", size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Where documents contain benchmark items.

    Returns one row per document and item found: (``id_column``, ``item_column``,
    similarity, first_word, n_words), for the most similar window. Words are compared
    without case and punctuation. Documents and items that are null or have no words
    match nothing; a document with a null id is reported with that null. Repeated rows
    are reported once. Other columns are ignored.
    """
    items = stored(_items(benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")), size), "items")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    table = _bit_table(items)
    known = lambda found: table[(found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
    share = 2 * similarity / (1 + similarity)

    def windows(words, counts):
        """(length, first word, words) of each window that may match an item."""
        for length in lengths:
            used = min(length, len(words))
            runs, least = max(used - size + 1, 1), max(length - size + 1, 1)
            need = np.ceil(share * (runs + least) / 2 - 1e-9)
            if runs < similarity * least or counts[min(size, length)][-1] < need:
                continue
            hits = np.concatenate([[0], np.cumsum(known(_of_length(shingles(words, min(size, length)), length)))])
            begin = np.flatnonzero(hits[runs:] - hits[:len(hits) - runs] >= need)
            begin = begin[begin <= len(words) - used]
            if len(begin):
                yield length, begin, used

    def search(parts):
        for part in parts:
            rows, out = [], [[], [], [], [], []]
            for i, words in enumerate(batches(part.column(1), _CODES)):
                if not len(words):
                    continue
                counts = {k: np.cumsum(known(shingles(words, k))) for k in {min(size, n) for n in lengths}}
                for length, begin, used in windows(words, counts):
                    for first, mark in zip(begin, simhash(words, begin, used)):
                        rows.append(i)
                        for column, value in zip(out, (length, int(first), used, int(mark), _weighted(shingles(words[first:first + used], size)).view(np.int64))):
                            column.append(value)
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, out, kinds)],
                                             names=["id", "length", "first_word", "n_words", "mark", "shingles"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = stored(texts.mapInArrow(search, f"id {kind}, length int, first_word int, n_words int, mark long, shingles array<long>"), "windows")

    block = lambda i: F.shiftrightunsigned("mark", 16 * i).bitwiseAND(65535)
    near = [sum(1 << b for b in flips) for n in range(RADIUS // 4 + 1) for flips in combinations(range(16), n)]
    listed = (items.select("item", "length", F.posexplode(F.array(*[block(i) for i in range(4)])).alias("block", "value"), F.col("mark").alias("item_mark"), F.col("shingles").alias("item_shingles"))
              .withColumn("value", F.explode(F.transform(F.array(*map(F.lit, near)), lambda flip: F.col("value").bitwiseXOR(flip)))))
    asked = found.select("*", F.posexplode(F.array(*[block(i) for i in range(4)])).alias("block", "value"))
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    pairs = (asked.join(listed, ["length", "block", "value"])
             .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS)
             .withColumn("similarity", shared / (F.size("shingles") + F.size("item_shingles") - shared))
             .where(F.col("similarity") >= similarity))
    best = pairs.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.similarity",
                       (-F.col("best.before")).alias("first_word"), "best.n_words")
