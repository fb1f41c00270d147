"""Text quality by tokeniser fertility, after plain word and line rules.

A public vocabulary fits ordinary prose: its tokens are several characters long, few
characters fall back to single bytes, and many different tokens occur. Text that is
shouted, padded with symbols, garbled or repeated fits worse than most texts of its
language, script and length, so the collection itself sets the bands. Wide fixed bands
by script hold besides, and alone where there are few texts to compare with.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import stored
from adscore.llm.word_hashes import batches, byte_codes, shingles

SYMBOLS = b"#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Band:
    """What is accepted: characters per token, the largest share of characters that
    fall back to bytes, and the least token entropy as a share of what a text of as
    many tokens can reach."""
    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: Fixed bands by script; scripts are told apart by their first and last code points.
BANDS = {
    "latin": Band(1.6, 8.0, 0.05, 0.5),
    "greek": Band(0.8, 6.0, 0.3, 0.45),
    "cyrillic": Band(1.0, 8.0, 0.1, 0.45),
    "other": Band(0.3, 8.0, 1.0, 0.4),
}
SCRIPTS = {"greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F), "other": (0x530, 0x1DFF)}
#: Code points from here on, other than general punctuation, count as "other".
BEYOND = 0x2C00

#: So many texts are needed to learn a band from.
LEAST_TEXTS = 30
#: How many interquartile ranges a text may lie outside the quartiles.
REACH = 1.5
#: The measures with the least interquartile range to assume, and whether too low and too
#: high values are bad.
MEASURES = {"chars_per_token": (0.03, True, True), "byte_share": (0.01, False, True), "token_entropy": (0.02, True, False)}

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "chars_per_token double, byte_share double, token_entropy double, script string, "
          "base_failed boolean, kept boolean")


def script_of(text: str) -> str:
    """The script that most letters of ``text`` beyond ASCII belong to; Latin if they
    are fewer than the rest."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = {name: int(((points >= low) & (points <= high)).sum()) for name, (low, high) in SCRIPTS.items()}
    counts["other"] += int((points >= BEYOND).sum())
    name = max(counts, key=counts.get)
    latin = int(((points >= 65) & (points < 0x250)).sum())
    return name if counts[name] > latin else "latin"


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in runs of eight words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    runs = shingles(words, WINDOW)
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    return int((edge.cumsum() > 0).sum())


def repeated_line_count(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor
    vocabulary = SentencePieceProcessor(model_file=path)
    return vocabulary, np.array([vocabulary.is_byte(i) for i in range(vocabulary.vocab_size())])


def pieces(text: str, size: int = 50_000):
    """``text`` in parts of about ``size`` characters, cut at white space, where no
    token of the vocabulary extends across."""
    start = 0
    while start < len(text):
        stop = text.find(" ", start + size)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def token_profile(text: str, path: str) -> tuple[float, float, float]:
    """Characters per token, the share of tokens that are single bytes, and the token
    entropy relative to the highest possible one (1 for a text of one token)."""
    vocabulary, is_byte = _vocabulary(path)
    ids = np.concatenate([np.array(vocabulary.encode(part), np.int64) for part in pieces(text)] or [np.zeros(0, np.int64)])
    if not len(ids):
        return 0.0, 0.0, 0.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    most = np.log(min(len(ids), 1000))
    return len(text) / len(ids), float(is_byte[ids].mean()), float(-(share * np.log(share)).sum() / most) if most else 1.0


def learned_bands(measured: DataFrame, by: list[str], name: str) -> DataFrame:
    """The columns ``by`` with a column ``name``: the lowest and highest usual value of
    each measure among the texts that are kept so far, for groups with enough of them."""
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES]
    groups = measured.where("kept").groupBy(*by).agg(F.count("*").alias("n"), *quartiles).where(F.col("n") >= LEAST_TEXTS)
    bounds = []
    for m, (least, low, high) in MEASURES.items():
        reach = REACH * F.greatest(F.col(m)[1] - F.col(m)[0], F.lit(least))
        bounds += [(F.col(m)[0] - reach if low else F.lit(float("-inf"))).alias(f"{m}_low"),
                   (F.col(m)[1] + reach if high else F.lit(float("inf"))).alias(f"{m}_high")]
    return groups.select(*by, F.struct(*bounds).alias(name))


def quality_rules(documents: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                  text_column: str = "text", bands: dict[str, Band] = BANDS, language_column: str = "lang") -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``vocabulary_path`` names a SentencePiece model with byte fallback. Returns one row
    per input row with ``id_column`` and the columns of ``RESULT``. ``base_failed``
    marks texts with fewer than 20 words or with over 30 % of their words in repeated
    runs; ``kept`` texts also lie within the fixed bands of their script and within those
    learned from texts of their language, script and length, or of any length if few have
    theirs. Null, empty and blank texts have no words and fail. Without a
    ``language_column`` all texts count as one language. Other columns are ignored.
    """
    codes = byte_codes(fold_case=False)

    @F.arrow_udf(RESULT)
    def rules(texts: pa.Array) -> pa.Array:
        rows = []
        for text, words in zip(texts, batches(texts, codes)):
            text = text.as_py() or ""
            raw = text.encode("utf-8", "surrogatepass")
            spaces = len(raw) - len(raw.translate(None, b" \t\n\v\f\r"))
            n, again = len(words), repeated_words(words)
            failed = n < 20 or 100 * again > 30 * n
            chars, byte_share, entropy = token_profile(text, vocabulary_path)
            script = script_of(text)
            band = bands.get(script, bands["other"])
            fits = (band.least_chars <= chars <= band.most_chars and byte_share <= band.most_bytes
                    and entropy >= band.least_entropy)
            rows.append((n, len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), repeated_line_count(text),
                         again, chars, byte_share, entropy, script, failed, fits and not failed))
        names = [part.split()[0] for part in RESULT.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.float64()] * 3 + [pa.string(), pa.bool_(), pa.bool_()]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    language = F.coalesce(F.col(language_column).cast("string"), F.lit("")) if language_column in documents.columns else F.lit("")
    measured = stored(documents.select(F.col(id_column), language.alias("_language"), rules(text_column).alias("_rules"))
                      .select(id_column, "_language", "_rules.*")
                      .withColumn("_length", F.floor(F.log2(F.greatest("n_words", F.lit(1))))), "text-measures")
    group = ["_language", "script"]
    compared = (measured.join(F.broadcast(learned_bands(measured, [*group, "_length"], "_near")), [*group, "_length"], "left")
                .join(F.broadcast(learned_bands(measured, group, "_any")), group, "left").withColumn("_band", F.coalesce("_near", "_any")))
    alone = F.col("_band").isNull()
    inside = [F.col(m).between(F.col("_band")[f"{m}_low"], F.col("_band")[f"{m}_high"]) for m in MEASURES]
    return (compared.withColumn("kept", F.col("kept") & (alone | (inside[0] & inside[1] & inside[2])))
            .select(id_column, *[part.split()[0] for part in RESULT.split(", ")]))


def default_vocabulary() -> str:
    """The byte-fallback vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
