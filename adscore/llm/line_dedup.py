"""Fuzzy removal of repeated lines across a collection of documents.

A line is compared by its words, without case and punctuation. Its index keys are the
first of its runs of three words, in one common order of all runs: replacing a fifth of
the words leaves some runs whole, and alike lines then have a key in common. Short lines
have all their runs as keys. Runs that are frequent everywhere come last in the order and
count only in pairs, as they would bring many unrelated lines together. The edit
similarity of the word sequences decides. Lines too short for that are repeated only if
all their words are equal. Of each connected group one occurrence stays, the one in the
document with the smallest id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import linked_groups, shared_keys, stored, stored_keys, stored_meanwhile
from adscore.llm.word_hashes import PUNCTUATION, WHITE_SPACE, byte_codes, mix, word_hashes

#: Keys of a line. With more of them, fewer alike lines of over 18 words go unseen:
#: at the lowest similarity, about one pair in 200.
KEYS = 12
#: Hash classes of word runs, by the upper bits of their hash.
CLASSES = 1 << 16
#: Lines indexed at once, so that a text of very many lines needs no more memory.
LINES_AT_ONCE = 1 << 15
#: Words of 64 bits in the parity bitmap of a line's words.
PARITY_WORDS = 8

_NO_PUNCTUATION = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def _lines(texts: pa.Array, min_words: int):
    """The lines of ``texts`` with at least ``min_words`` words: the row and the place
    of each, its hash, and the words of all lines with the bounds of each."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    words, first = word_hashes(split.flatten(), byte_codes(WHITE_SPACE + PUNCTUATION))
    row = np.asarray(pc.list_parent_indices(split))
    ends = np.asarray(split.value_lengths()).cumsum()
    place = np.arange(len(row)) - np.concatenate([[0], ends])[row]
    long = np.flatnonzero(np.diff(first) >= max(min_words, 1))
    weighted = mix(words + np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1], np.diff(first)).astype(np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
    marks = mix(sums[first[long + 1]] - sums[first[long]])
    return row[long], place[long], marks, words, first[long], first[long + 1]


def _of_lines(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The words of the chosen lines one after another."""
    counts = end - begin
    return words[np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]


def word_runs(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of three words of the chosen lines, and the line of each."""
    counts = np.maximum(end - begin - 2, 0)
    at = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    step = np.uint64(0xD6E8FEB86659FD93)
    return mix((words[at] * step + words[at + 1]) * step + words[at + 2]), np.repeat(np.arange(len(begin)), counts)


def run_keys(words: np.ndarray, begin: np.ndarray, end: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index keys of the chosen lines, and the line of each key, in order.
    ``frequent`` says of each hash class whether its runs count only in pairs."""
    keys, lines = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start in range(0, len(begin), 1 << 16):
        runs, line = word_runs(words, begin[start:start + (1 << 16)], end[start:start + (1 << 16)])
        often = frequent[(runs >> np.uint64(48)).astype(np.int64)].astype(np.uint64)
        # line, frequent or not, and hash in one number, so that one sort orders all
        order = np.unique(line.astype(np.uint64) << np.uint64(48) | often << np.uint64(47) | runs & np.uint64((1 << 47) - 1))
        line = (order >> np.uint64(48)).astype(np.int64)
        first = np.searchsorted(line, line)
        chosen = np.arange(len(line)) - first < KEYS
        only = np.searchsorted(line, line, "right") - first == 1
        key, line, only = order[chosen] & np.uint64((1 << 48) - 1), line[chosen], only[chosen]
        rare = (key >> np.uint64(47) == 0) | only
        found, owner = [key[rare]], [line[rare]]
        key, line = key[~rare], line[~rare]
        for step in range(1, KEYS):
            together = line[step:] == line[:-step]
            found.append(mix(key[:-step][together] * np.uint64(3) + key[step:][together]))
            owner.append(line[step:][together])
        owner = np.concatenate(owner)
        sort = np.argsort(owner, kind="stable")
        keys.append(np.concatenate(found)[sort])
        lines.append(owner[sort] + start)
    return np.concatenate(keys), np.concatenate(lines)


def frequent_runs(texts: DataFrame, min_words: int) -> np.ndarray:
    """Which hash classes hold frequent runs, counted over all documents."""
    def count(parts):
        total = np.zeros(CLASSES, np.int64)
        for part in parts:
            for start in range(0, len(part), 512):
                *_, words, begin, end = _lines(part.slice(start, 512).column(0), min_words)
                total += np.bincount((word_runs(words, begin, end)[0] >> np.uint64(48)).astype(np.int64), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["class", "n"])

    total = np.zeros(CLASSES, np.int64)
    for index, n in texts.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        total[index] = n
    return total > 1.5 * total.mean() + 400


def parity_bitmaps(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Bits that say of each of 512 hash classes whether an odd number of a line's words
    lies in it: eight numbers for each line, which must have words. Two lines differ by at
    least as many words as bits."""
    of = _of_lines(words, begin, end)
    first = np.concatenate([[0], np.cumsum(end - begin)[:-1]])
    bit, part = np.uint64(1) << (of & np.uint64(63)), (of >> np.uint64(6)) & np.uint64(PARITY_WORDS - 1)
    out = np.empty((len(begin), PARITY_WORDS), np.uint64)
    for i in range(PARITY_WORDS if len(begin) else 0):
        out[:, i] = np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), first)
    return out.view(np.int64).ravel()


def line_words(line: str) -> list[bytes]:
    return line.encode("utf-8", "surrogatepass").lower().translate(_NO_PUNCTUATION).split()


def edit_similar(a: list, b: list, similarity: float) -> bool:
    """Whether the longest common subsequence of ``a`` and ``b``, doubled, is at least
    ``similarity`` of their joint length.

    One bit per word of ``a`` says whether the length grows there; a word of ``b`` updates
    all of them with four operations on whole numbers of that many bits.
    """
    if similarity * (len(a) + len(b)) > 2 * min(len(a), len(b)) + 1e-9:
        return False
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    flat = every
    for word in b:
        if word in places:
            met = flat & places[word]
            flat = (flat + met | flat - met) & every
    return 2 * (len(a) - flat.bit_count()) + 1e-9 >= similarity * (len(a) + len(b))


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_words: int = 10, similarity: float = 0.8, min_exact_words: int = 3) -> DataFrame:
    """The lines to remove so that each group of alike lines stands once.

    Returns (``id_column``, digest, lines) with the sorted places, from 0, of the removed
    lines, for documents that lose any; ``digest`` is the xxhash64 of the text. Lines with fewer than ``min_words`` words, such as
    licence lines, go only if all their words are repeated; those with fewer than
    ``min_exact_words`` are left alone, as headings of a word or two recur without being
    copies. Null texts and rows with a null id lose nothing. Rows that repeat both id and
    text count as one document.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest"),
                             F.col(text_column).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    frequent = frequent_runs(texts, min_words)

    def index(parts):
        for part in parts:
            for start in range(0, len(part), 64):
                some = part.slice(start, 64)
                row, place, marks, words, begin, end = _lines(some.column(2), min(min_exact_words, min_words))
                for at in range(0, len(row), LINES_AT_ONCE):
                    now = slice(at, at + LINES_AT_ONCE)
                    first, last = begin[now], end[now]
                    keys, owner = run_keys(words, first, np.where(last - first < min_words, first, last), frequent)
                    bounds = np.searchsorted(owner, np.arange(len(first) + 1))
                    parity = parity_bitmaps(words, first, last).reshape(-1, PARITY_WORDS)
                    yield pa.RecordBatch.from_arrays(
                        [some.column(0).take(pa.array(row[now])), some.column(1).take(pa.array(row[now])), pa.array(place[now], pa.int32()),
                         pa.array(marks[now].view(np.int64)), pa.array(last - first, pa.int32()),
                         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64))),
                         *[pa.array(parity[:, i]) for i in range(PARITY_WORDS)]],
                        names=["id", "digest", "line", "mark", "n_words", "keys", *bits])

    bits = [f"p{i}" for i in range(PARITY_WORDS)]
    columns = f"id {kind}, digest long, line int, mark long, n_words int, keys array<long>, " + ", ".join(f"{x} long" for x in bits)
    with stored_meanwhile(texts.mapInArrow(index, columns), "line-index") as indexed:
        lines = stored(indexed.select("id", "digest", "line", "mark"), "lines")
        sketches = (indexed.groupBy(F.col("mark").alias("node")).agg(*[F.first(x).alias(x) for x in ("n_words", *bits)])
                    .select("node", F.struct("n_words", *bits).alias("sketch")))
        keys, sketches = stored_keys(shared_keys(indexed.where("size(keys) > 0").select(F.col("mark").alias("node"), "keys")), sketches)
    distinct = stored(lines.groupBy("mark").agg(F.min(F.struct("id", "digest", "line")).alias("first"), F.count("*").alias("n")), "distinct-lines")

    def possible(a, b):  # alike lines have few words that only one of them has
        different = sum(F.bit_count(a[f"p{i}"].bitwiseXOR(b[f"p{i}"])) for i in range(PARITY_WORDS))
        return F.greatest(F.abs(a["n_words"] - b["n_words"]), different) <= (1 - similarity) * (a["n_words"] + b["n_words"]) + 1e-9

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([edit_similar(line_words(x.as_py()), line_words(y.as_py()), similarity) for x, y in zip(a, b)], pa.bool_())

    # The lines to compare are fetched from the texts once, for all tests.
    wanted = (sketches.select(F.col("node").alias("mark")).join(distinct.select("mark", "first.*"), "mark")
              .groupBy("id", "digest").agg(F.collect_list(F.struct("mark", "line")).alias("wanted")))
    # As the one element of an array, the split text is not split again for each line.
    chosen = F.transform(F.array(F.split("text", "\n")), lambda parts: F.transform("wanted", lambda x: F.struct(x["mark"], parts[x["line"]].alias("line"))))
    found = texts.join(wanted, ["id", "digest"]).select(F.explode(chosen[0]).alias("x"))
    found = stored(found.groupBy("x.mark").agg(F.first("x.line").alias("line")), "line-texts")

    def verify(pairs):
        both = pairs.join(found.toDF("a", "line_a"), "a").join(found.toDF("b", "line_b"), "b")
        return both.where(similar("line_a", "line_b")).select("a", "b")

    groups = linked_groups(keys, sketches, possible, verify)
    member = (distinct.select("mark", "first", "n").join(groups.withColumnRenamed("node", "mark"), "mark", "left")
              .withColumn("component", F.coalesce("component", "mark")))
    kept = member.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).where("total > 1")
    kept = member.join(kept, "component").select("mark", "kept")
    gone = lines.select("id", "digest", "line", "mark").join(kept, "mark").where("struct(id, digest, line) <> kept")
    return gone.groupBy("id", "digest").agg(F.sort_array(F.collect_set("line")).alias("lines")).withColumnRenamed("id", id_column)


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_words: int = 10, similarity: float = 0.8, min_exact_words: int = 3) -> DataFrame:
    """``documents`` with the lines of ``repeated_lines`` taken out of their texts. All
    rows and columns stay; a text that has nothing left is empty."""
    gone = repeated_lines(documents, id_column, text_column, min_words, similarity, min_exact_words).toDF("id", "digest", "lines")
    # As one column, the row keeps its own columns apart from those of the lines.
    rows = documents.select(F.struct("*").alias("row"))
    same = (F.col(f"row.{id_column}") == F.col("id")) & (F.xxhash64(f"row.{text_column}") == F.col("digest"))
    text = F.array_join(F.filter(F.split(f"row.{text_column}", "\n"), lambda line, i: ~F.array_contains("lines", i)), "\n")
    return rows.join(gone, same, "left").select(*[
        (F.when(F.col("lines").isNull(), F.col("row")[c]).otherwise(text) if c == text_column else F.col("row")[c]).alias(c)
        for c in documents.columns])
