"""Document quality from a conditional random field over the lines of a text.

Every line is good or bad. Its own features and those of its neighbours speak for one
or the other, and a chain weight says how often neighbouring lines agree. The forward
and backward passes give each line's probability of being good; weighted by length,
they make up the quality of the document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscore.llm.labelled import fit_logistic, held_out, training_sample

_OUTSIDE = np.zeros(10)
SYMBOLS = b"#*$%&|<>{}[]\\^~=_@+"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"!?.,;:"


def line_features(line: str) -> tuple[float, ...]:
    """What a line looks like on its own: length, shares of symbols, capitals, digits
    and punctuation, long or few distinct words."""
    raw = line.encode("utf-8", "surrogatepass")
    words = raw.split()
    n, count = max(len(raw), 1), max(len(words), 1)
    share = lambda some: (len(raw) - len(raw.translate(None, some))) / n
    return (1.0, math.log1p(len(words)), min(1.0, 5 * share(SYMBOLS)), min(1.0, 2 * share(CAPITALS)), min(1.0, 3 * share(DIGITS)),
            min(1.0, 5 * share(MARKS)), min(2.0, n / count / 10), (1 - len(set(words)) / count) * min(1.0, count / 20),
            sum(map(str.__eq__, (w := line.split())[1:], w)) / count, float(raw.rstrip()[-1:] in (b".", b"!", b"?")))


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row for each line that is not blank, with its features, those of the line
    before and those of the line after; and the lengths of these lines."""
    lines = [line for line in text.split("\n") if line.strip()]
    own = np.array([line_features(line) for line in lines]).reshape(-1, len(_OUTSIDE))
    around = np.vstack([_OUTSIDE, own, _OUTSIDE])
    return np.hstack([own, around[:-2], around[2:]]), np.array([len(line) for line in lines], float)


def good_lines(evidence: np.ndarray, bond: float) -> np.ndarray:
    """The probability that each line is good, from the log-odds that its features give
    it and the log-odds ``bond`` of neighbours being alike."""
    def passed_on(x):  # log-odds that a neighbour's log-odds x imply
        return math.log((math.exp(x + bond) + 1) / (math.exp(x) + math.exp(bond)))

    values = np.clip(evidence, -30, 30).tolist()
    ahead, back = [0.0] * len(values), [0.0] * len(values)
    for i in range(1, len(values)):
        ahead[i] = passed_on(ahead[i - 1] + values[i - 1])
        back[-i - 1] = passed_on(back[-i] + values[-i])
    return 1 / (1 + np.exp(-(np.array(values) + ahead + back)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, float]:
    """The weights of the line features and the bond between neighbours.

    Only documents have labels. The lines of good ones are good; those of bad ones
    start out bad, and each round the model says anew which of them are, at least one
    per document. Features and bond are fitted by pseudo-likelihood: each line given
    its neighbours.
    """
    states = [np.full(len(x), float(y)) for (x, _), y in zip(texts, labels)]
    features = np.vstack([x for x, _ in texts])
    for _ in range(rounds):
        near = [np.concatenate([[0], 2 * s[:-1] - 1]) + np.concatenate([2 * s[1:] - 1, [0]]) if len(s) else s for s in states]
        weights = fit_logistic(np.column_stack([features, np.concatenate(near)]), np.concatenate(states), penalty=1.0)
        bond = float(np.clip(weights[-2], 0, 2))
        own = np.append(weights[:-2], weights[-1])
        for i, ((x, _), y) in enumerate(zip(texts, labels)):
            if not y and len(x):
                p = good_lines(x @ own[:-1] + own[-1], bond)
                states[i] = (p > 0.5).astype(float)
                states[i][p.argmin()] = 0.0
    return own, bond


def text_quality(text: str, weights: np.ndarray, bond: float) -> float:
    """The share of a text, by length, that lies in good lines; 0 without any lines."""
    features, lengths = text_features(text)
    if not len(lengths):
        return 0.0
    return float(np.average(good_lines(features @ weights[:-1] + weights[-1], bond), weights=lengths))


def quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label: str = "quality", most_training: int = 8_000) -> Column:
    """Train on about ``most_training`` labelled documents at most, none of them held
    out, and return the quality score (0 to 1) of the texts in ``text_column``.

    Null, empty and blank texts have quality share 0. Without labels of both kinds all
    scores lie on the side of the only one.
    """
    sample = training_sample(documents, labels, label, most_training, id_column, text_column)

    def features(parts):
        for part in parts:
            for text, y in zip(part.column(0), part.column(1)):
                x, lengths = text_features(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([lengths.tobytes()]), pa.array([y.as_py()], pa.int32())], names=["x", "n", "label"])

    rows = sample.select("text", "label").mapInArrow(features, "x binary, n binary, label int").collect()
    texts = [(np.frombuffer(r.x).reshape(-1, 3 * len(_OUTSIDE)), np.frombuffer(r.n)) for r in rows]
    known = np.array([r.label for r in rows], float)
    weights, bond = train(texts, known) if len(rows) and sum(len(x) for x, _ in texts) else (np.zeros(3 * len(_OUTSIDE) + 1), 0.0)
    share = np.array([np.average(good_lines(x @ weights[:-1] + weights[-1], bond), weights=n) if len(n) else 0.0 for x, n in texts])
    slope, constant = fit_logistic(share[:, None], known)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        shares = np.array([text_quality(text.as_py() or "", weights, bond) for text in texts])
        return pa.array(1 / (1 + np.exp(-(slope * shares + constant))), pa.float64())

    return score(text_column)


def quality_scores(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """One row per input row: ``id_column``, held_out, score, and predicted, 1 from
    ``threshold``. Other columns are ignored."""
    score = quality_model(documents, labels, id_column, text_column)
    return (documents.select(id_column, F.coalesce(held_out(id_column), F.lit(False)).alias("held_out"), score.alias("score"))
            .select("*", (F.col("score") >= threshold).cast("int").alias("predicted")))


def good_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose score is at least ``threshold``, unchanged."""
    return documents.where(quality_model(documents, labels, id_column, text_column) >= threshold)
