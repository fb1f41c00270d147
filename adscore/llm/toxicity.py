"""Toxic passages: maximum-scoring segments over the words of a text.

Each word scores by how much likelier it is in toxic documents. The log-odds are
estimated with an informative Dirichlet prior, the word's frequency in both classes
together, and only the part that is certain beyond chance counts. All other words cost
a little, so that a run of toxic words stands out as a segment. One linear scan finds
all maximal segments. Extreme-value statistics say which of them chance would not
produce, and turn their scores into a probability for the document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import stored
from adscore.llm.labelled import fit_logistic, held_out, training_sample

#: Weight of the prior, as a share of the sample, and of the certainty demanded, in
#: standard deviations.
PRIOR = 0.1
CERTAINTY = 2.5
#: Score of a word that the classes use alike.
OTHER_WORD = -0.05
#: Scale of the number of chance segments per word; the calibration absorbs its error.
CHANCE = 0.1
#: A passage is significant if fewer than this many are expected by chance.
EXPECTED = 0.05

_WORD = re.compile(r"\w+")


def word_scores(sample: DataFrame) -> dict[str, float]:
    """The words that differ between toxic (label 1) and other documents of ``sample``
    with certainty, with the certain part of their log-odds. A word counts once per
    document. The sample's bound bounds the result, which goes to every task."""
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return {}
    words = sample.select("label", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+', 0)"))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    prior, weight = PRIOR * (F.col("a") + F.col("b")), PRIOR * (toxic + other)
    odds = lambda n, total: F.log((n + prior) / (total + weight - n - prior + 1e-9))
    counts = (counts.withColumn("odds", odds(F.col("a"), toxic) - odds(F.col("b"), other))
              .withColumn("certain", F.abs("odds") - CERTAINTY * F.sqrt(1 / (F.col("a") + prior) + 1 / (F.col("b") + prior))))
    rows = counts.where("certain > 0").select("word", F.signum("odds") * F.col("certain")).collect()
    return dict(map(tuple, rows))


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (begin, end, score) of ``scores``, in order, by the
    linear-time algorithm of Ruzzo and Tompa."""
    found: list[tuple[int, int, float, float]] = []  # begin, end, sum before, sum after
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        begin, left = i, before
        at = kept = len(found)
        while True:
            while at and found[at - 1][2] >= left:
                at -= 1
            if at == 0 or found[at - 1][3] >= total:
                break
            at = kept = at - 1
            begin, left = found[at][0], found[at][2]
        del found[kept:]
        found.append((begin, i + 1, left, total))
    return [(begin, end, after - before) for begin, end, before, after in found]


def toxic_passages(text: str, scores: dict[str, float], scale: float) -> tuple[list, float]:
    """The significant passages (start, end, surprise) of a text in characters, and
    the surprise of all of them together. Surprise is the negative logarithm of the
    number of such passages expected by chance. A word that only repeats the one before
    it says nothing new and scores like any other word."""
    lower = text.lower()
    words = _WORD.findall(lower)
    values = [OTHER_WORD if word == last else scores.get(word, OTHER_WORD) for last, word in zip(["", *words], words)]
    found = [(begin, end, scale * score - np.log(CHANCE * len(words))) for begin, end, score in segments(values)]
    found = [x for x in found if x[2] > -np.log(EXPECTED)]
    if not found:
        return [], 0.0
    spans = [match.span() for match in _WORD.finditer(lower)]
    total = float(sum(x[2] for x in found))
    if len(lower) != len(text):  # a letter whose small form is longer moved the places
        return [(0, len(text), total)], total
    return [(spans[begin][0], spans[end - 1][1], float(s)) for begin, end, s in found], total


def chance_scale(scores: dict[str, float], sample: DataFrame) -> float:
    """The positive root x of E[exp(x * score)] = 1 over the words of documents that
    are not toxic: the decay rate of chance segment scores."""
    def totals(parts):
        count, n = {}, 0
        for part in parts:
            for text in part.column(0):
                for word in _WORD.findall(text.as_py().lower()):
                    n += 1
                    if word in scores:
                        count[word] = count.get(word, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(["", *count]), pa.array([n, *count.values()], pa.int64())], names=["word", "n"])

    rows = dict(sample.where("label = 0").select("text").mapInArrow(totals, "word string, n long").groupBy("word").sum("n").collect())
    n = rows.pop("", 0) + len(scores) / 2
    values = np.array([*scores.values(), OTHER_WORD])
    share = np.array([(rows.get(word, 0) + 0.5) / n for word in scores])
    share = np.append(share, max(1e-9, 1 - share.sum()))
    low, high = 1e-6, 1.0
    excess = lambda x: float((share * np.exp(np.minimum(x * values, 700))).sum()) - 1
    if excess(low) > 0:
        return low
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             label: str = "toxic", most_training: int = 20_000) -> DataFrame:
    """Score every document for toxicity and list its toxic passages.

    The model learns from about ``most_training`` labelled documents at most, none of
    them held out. Returns one row per input row: ``id_column``, held_out, score (0 to
    1, higher: toxic), predicted (1 from 0.5), and passages (start, end, surprise) with
    places in characters. Null and empty texts have no passages and get the score of a
    text without any. Without labels of both kinds, no text has passages. Other columns
    are ignored.
    """
    sample = training_sample(documents, labels, label, most_training, id_column, text_column)
    scores = word_scores(sample)
    scale = chance_scale(scores, sample) if scores else 0.0

    @F.arrow_udf("array<struct<start: int, end: int, surprise: double>>")
    def passages(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())])
        rows = [toxic_passages(text.as_py() or "", scores, scale)[0] for text in texts]
        return pa.array([[dict(zip(("start", "end", "surprise"), x)) for x in row] for row in rows], pa.list_(kind))

    surprise = F.log1p(F.aggregate("passages", F.lit(0.0), lambda total, x: total + x["surprise"]))
    rows = np.array(sample.select("label", passages("text").alias("passages")).select("label", surprise).collect(), float).reshape(-1, 2)
    slope, constant = fit_logistic(rows[:, 1:], rows[:, 0])
    scored = documents.select(F.col(id_column), passages(text_column).alias("passages"))
    score = 1 / (1 + F.exp(-(slope * surprise + constant)))
    return (scored.select(id_column, F.coalesce(held_out(id_column), F.lit(False)).alias("held_out"), score.alias("score"), "passages")
            .select(id_column, "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"))
