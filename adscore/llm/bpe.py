"""Byte-pair encoding as a stream, and the way back.

A merge list is applied without looking at a whole text at once. Reading one more
symbol, the encoding of everything read so far ends in exactly one token: the one that
the merge list would also leave standing beside the token before it. No later token can
begin further back than the longest token reaches, so that length is the lookahead that
suffices: tokens on which all endings within it agree are final and are emitted. What
is held in memory does not grow with the text.

Decoding maps ids to bytes and turns complete characters into text as they arrive.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and symbol pairs that each task remembers before it starts afresh.
REMEMBERED = 250_000
#: Bytes of text that are split into words at once.
BLOCK = 1 << 16

_SPACE = re.compile(rb"\s")


class Transducer:
    """Encodes the pieces of a text by one merge list, symbol by symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str) -> None:
        self.ids, self.word_end = vocabulary, word_end
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        length = {}
        for a, b in merges:
            length[a + b] = length.get(a, 1) + length.get(b, 1)
        self.lookahead = max(length.values(), default=1)
        self.origin: dict[str, tuple[str, str, int] | None] = {}
        self.stands: dict[tuple[str, str], bool] = {}

    def symbols(self, token: str) -> list[str]:
        ended = bool(self.word_end) and token.endswith(self.word_end) and token != self.word_end
        letters = list(token[:-len(self.word_end)] if ended else token)
        return letters[:-1] + [letters[-1] + self.word_end] if ended else letters

    def made(self, token: str) -> tuple[str, str, int] | None:
        """The last merge that makes ``token`` from its own letters: both parts and the rank,
        which is -1 for a single letter. None if the merges do not come to that token."""
        if token not in self.origin:
            symbols, last = self.symbols(token), ("", "", -1)
            while len(symbols) > 1:
                rank, i = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
                if rank == len(self.rank):
                    break
                pair, out, i = (symbols[i], symbols[i + 1]), [], 0
                while i < len(symbols):
                    joined = tuple(symbols[i:i + 2]) == pair
                    out.append(symbols[i] + symbols[i + 1] if joined else symbols[i])
                    i += 1 + joined
                symbols, last = out, (*pair, rank)
            self.origin[token] = last if len(symbols) == 1 else None
        return self.origin[token]

    def compatible(self, left: str, right: str) -> bool:
        """Whether both tokens survive side by side; an empty ``left`` asks whether
        ``right`` survives alone.

        Going back in time, the later one of the two last merges is undone. What then
        stood on both sides of the border must not have a merge that came first.
        """
        known = self.stands.get((left, right))
        if known is None:
            if len(self.stands) > REMEMBERED:
                self.stands.clear()
            known = self.stands[left, right] = self._compatible(left, right)
        return known

    def _compatible(self, left: str, right: str) -> bool:
        if self.made(right) is None or left and self.made(left) is None:
            return False
        until = len(self.rank)
        while left:
            if self.rank.get((left, right), until) < until:
                return False
            (_, inner, left_rank), (outer, _, right_rank) = self.made(left), self.made(right)
            if left_rank == right_rank == -1:
                break
            if left_rank > right_rank:
                left, until = inner, left_rank
            else:  # of equal merges, the one further left comes first
                right, until = outer, right_rank + 1
        return True

    def encode_short(self, piece: str) -> list[str]:
        """The tokens of a piece within the lookahead. None of them is final before its end.

        The longest token that survives beside the one before it comes next. Where none
        does, the one before it was too long. Only one encoding leads to each place, so a
        place that had to be left is not entered again.
        """
        text, ids, stands = piece + self.word_end, self.ids, self.stands
        if text in ids and self.compatible("", text):
            return [text]
        size, letters = len(text), len(piece)
        found, left, last, start, end = [], set(), "", 0, letters - 1
        while True:
            while end > start:
                token = text[start:end]
                if token in ids and end not in left:
                    known = stands.get((last, token))
                    if self.compatible(last, token) if known is None else known:
                        break
                # The last letter and the word's end are one symbol.
                end = letters - 1 if end == size else end - 1
            else:
                if not found:
                    return []
                left.add(start)
                end = start - 1
                start -= len(found.pop())
                last = found[-1] if found else ""
                continue
            found.append(token)
            if end == size:
                return found
            last, start, end = token, end, size

    def encode(self, letters: Iterable[str]) -> Iterator[str]:
        """The tokens of one piece of any length, each as soon as it is final."""
        endings: list[tuple[str, int]] = [("", -1)]  # last token, and where it starts, for each place since the last final one
        held: list[str] = []
        after = iter(letters)
        letter = next(after, None)
        while letter is not None:
            following = next(after, None)
            held.append(letter if following is not None else letter + self.word_end)
            place, token = len(held), ""
            for start in range(place - 1, max(-1, place - 1 - self.lookahead), -1):
                token = held[start] + token
                if token in self.ids and endings[start][1] != -2 and self.compatible(endings[start][0], token):
                    endings.append((token, start))
                    break
            else:
                endings.append(("", -2))  # no encoding ends here
            if place >= 4 * self.lookahead:
                final = self._agreed(endings)
                path, at = [], final
                while endings[at][1] >= 0:
                    path.append(endings[at][0])
                    at = endings[at][1]
                yield from reversed(path)
                if final:
                    endings = [(endings[final][0], -1)] + [(t, s - final if s >= 0 else s) for t, s in endings[final + 1:]]
                    held = held[final:]
            letter = following
        path, at = [], len(endings) - 1
        while at > 0 and endings[at][1] >= 0:
            path.append(endings[at][0])
            at = endings[at][1]
        yield from reversed(path)

    def _agreed(self, endings: list[tuple[str, int]]) -> int:
        """The last place that every ending within the lookahead has come through."""
        open_places = {i for i in range(len(endings) - self.lookahead, len(endings)) if endings[i][1] != -2}
        while len(open_places) > 1:
            last = max(open_places)
            open_places.remove(last)
            open_places.add(max(endings[last][1], 0))
        return open_places.pop()


class Codec:
    """The encoder and decoder that a tokenizer file describes."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        self.rules = Tokenizer.from_file(path)  # for its normalisation and its split into pieces
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: token for token, i in {**model["vocab"], **self.special}.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.bytes = [self._bytes_of(name) for name in self.names]
        self.codes = {token: i.to_bytes(4, "little") for token, i in model["vocab"].items()}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        known = self.pieces.get(piece)
        if known is None:
            if len(self.pieces) > REMEMBERED:
                self.pieces.clear()
            use = self.transducer
            tokens = use.encode_short(piece) if len(piece) <= use.lookahead else use.encode(piece)
            known = self.pieces[piece] = b"".join([self.codes[token] for token in tokens])
        return known

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of runs without white space, which no token extends beyond.
        They are normalised and split into pieces together."""
        texts = [word.decode("utf-8", "surrogatepass") for word in words]
        line = " ".join(texts)
        normal = self.rules.normalizer.normalize_str(line) if self.rules.normalizer else line
        ends = np.array([len(part) + 1 for part in normal.split(" ")]).cumsum()
        if len(ends) != len(words) or (self.split and self.split.search(line)):
            # One of them has a special token, or white space of another kind.
            for word, text in zip(words, texts):
                self.words[word] = self._word(text)
            return
        pieces = self.rules.pre_tokenizer.pre_tokenize_str(normal)
        bounds = np.searchsorted([at for _, (at, _) in pieces], ends).tolist()
        known = self.pieces
        ids = [known.get(piece) or self._piece(piece) for piece, _ in pieces]
        for word, begin, end in zip(words, [0, *bounds], bounds):
            self.words[word] = b"".join(ids[begin:end])

    def _word(self, text: str) -> bytes:
        out = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            elif part:
                normal = self.rules.normalizer.normalize_str(part) if self.rules.normalizer else part
                out += [self._piece(piece) for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers. It is read in blocks
        that end at white space."""
        data, out, start = text.encode("utf-8", "surrogatepass"), [], 0
        while start < len(data):
            gap = _SPACE.search(data, start + BLOCK)
            end = gap.end() if gap else len(data)
            words, known = data[start:end].split(), self.words
            if len(known) > REMEMBERED:
                known.clear()
            new = [word for word in dict.fromkeys(words) if word not in known]
            if new:
                self._learn(new)
            out += [known[word] for word in words]
            start = end
        return b"".join(out)

    def tokens(self, ids: bytes) -> str:
        """The tokens by name, separated by spaces: how a tokenizer without a decoder of
        its own shows them."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def text(self, ids: bytes) -> str:
        """The text that the ids stand for, with a space after each finished word. The bytes
        of a block of ids go through a decoder that keeps a character open over its end."""
        reader, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        values = np.frombuffer(ids, "<u4")
        for start in range(0, len(values), BLOCK):
            out.append(reader.decode(b"".join([self.bytes[i] for i in values[start:start + BLOCK].tolist()])))
        return "".join(out) + reader.decode(b"", final=True)

    def _bytes_of(self, name: str) -> bytes:
        values, end = _byte_values(), self.transducer.word_end
        ended = bool(end) and name.endswith(end)
        return bytes(values[x] for x in (name[:-len(end)] if ended else name)) + b" " * ended


@lru_cache(maxsize=1)
def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for characters from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encoded(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``tokenizer_path`` names a file of the tokenizers library with a BPE model over
    pieces that hold no white space. Returns the columns of ``documents`` with
    ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text
    that the ids stand for, with a space after each finished word. These two replace columns of the same name. Null and
    empty texts have no ids.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        use = codec(tokenizer_path)
        return pa.array([use.encode(text.as_py() or "") for text in texts], pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        use = codec(tokenizer_path)
        return pa.array([use.text(x.as_py() or b"") for x in ids], pa.string())

    return documents.withColumn("token_ids", encode(text_column)).withColumn("decoded", decode("token_ids"))


def encoding_digests(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, n_tokens, and the SHA-256 of the ids and of the token names, to
    compare encodings without moving them."""
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        use, rows = codec(tokenizer_path), []
        for text in texts:
            ids = use.encode(text.as_py() or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(use.tokens(ids).encode("utf-8")).hexdigest()))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(id_column, digest(text_column).alias("_digest")).select(id_column, "_digest.*")


def default_tokenizer() -> str:
    """The BPE tokenizer with word ends in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
