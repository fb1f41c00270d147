"""Credentials in texts, told apart by how widely each one is copied.

Three plain patterns find assignments, access key ids and hexadecimal keys. Longer
mixed tokens are candidates too, but most are harmless, so the whole collection
decides: a candidate that many owners share is a documentation example, and one that a
single owner has looks live, however many documents repeat it. Candidates are compared by hash; no secret leaves its
document.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token")
#: A candidate of so many owners is an example.
EXAMPLE_OWNERS = 3

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}(?![A-Za-z0-9_-])")
_ASSIGN_WORDS = re.compile(r"passw|secret|token|api_?key", re.I | re.A)


def _mixed(value: str) -> bool:
    """Whether a token has capitals, small letters and at least three digits, in many
    different characters, as generated keys do."""
    return (value.lower() != value != value.upper() and sum(map(str.isdigit, value)) >= 3
            and len(set(value)) >= 12)


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every candidate, by start and kind."""
    found = []
    if _ASSIGN_WORDS.search(text):
        found += [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    found += [("token", *m.span(), m[0]) for m in _TOKEN.finditer(text)
              if _mixed(m[0]) and not any(start < m.end() and m.start() < end for start, end in taken)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            owner_column: str = "source") -> DataFrame:
    """Find the secrets of every document and class them by ownership.

    A document counts as a repository of its owner. Returns one row per input row:
    ``id_column``, and found, an array of (kind, start, end, sha256, owners,
    repositories, live) with places in characters. ``live`` is true for candidates
    that few owners share. Mixed tokens (kind "token") are listed only if live; the
    other kinds always. Null and empty texts have none. A null owner counts as one
    owner of its own; rows with a null id count as one repository each. Other columns
    are ignored.
    """
    @F.arrow_udf("array<struct<kind: string, start: int, end: int, sha256: string>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sha256", pa.string())])
        return pa.array([[{"kind": k, "start": a, "end": b, "sha256": hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()}
                          for k, a, b, value in candidates(text.as_py() or "")] for text in texts], pa.list_(kind))

    rows = stored(documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
                                   scan(text_column).alias("found")).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = rows.where(F.size("found") > 0).select("row", "id", "owner", F.explode("found").alias("x"))
    by_owner = (each.select(F.col("x.sha256").alias("sha256"), "owner", "row").distinct()
                .groupBy("sha256", "owner").agg(F.count("*").alias("n")))
    spread = by_owner.groupBy("sha256").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    live = F.col("owners") < EXAMPLE_OWNERS
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    known = (each.select("row", "x.*").join(spread, "sha256").withColumn("live", live).where("live or kind <> 'token'")
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end", "sha256", "owners", "repositories", "live"))).alias("found")))
    known = known.withColumn("found", F.transform("found", lambda x: F.struct(
        *[x[name].alias(name) for name in ("kind", "start", "end", "sha256", "owners", "repositories", "live")])))
    return (rows.select("row", F.col("id").alias(id_column)).join(known, "row", "left")
            .select(id_column, F.coalesce("found", F.array().cast(known.schema["found"].dataType)).alias("found")))
