"""Resolving "not modified" records of a web archive to the responses they stand for.

A crawler that is told that a page has not changed stores a revisit record without a
body. It is resolved to the latest earlier full response of the same canonical
address, if their validators agree; its headers are those of the response, updated
with what a "304 Not Modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscore.llm.asof import latest_before

#: Headers that a "304 Not Modified" answer replaces in the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that identify the visitor or the referrer, not the page.
VISITOR_PARAMETERS = r"^(utm_\w+|gclid|fbclid|ref|sid|sessionid|phpsessid)="


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: without scheme, user, "www.", default
    port, fragment, last slash and visitor parameters, the others sorted."""
    part = lambda i: F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)\??([^#]*)", i)
    host = F.regexp_replace(F.lower(part(1)), r"^(?:[^@]*@)?(?:www\d*\.)?|:(?:80|443)?$|\.(?=:|$)", "")
    path = F.regexp_replace(part(2), r"/+$", "")
    asked = F.array_sort(F.filter(F.split(part(3), "&"), lambda x: (x != "") & ~F.lower(x).rlike(VISITOR_PARAMETERS)))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise(""))


def header_map(headers: Column) -> Column:
    """Headers by names in small letters; of names that then clash, the first stays."""
    entries = F.filter(F.map_entries(headers), lambda x: x["key"].isNotNull())
    names = F.transform(entries, lambda x: F.lower(x["key"]))
    first = F.filter(entries, lambda x, i: F.array_position(names, F.lower(x["key"])) == i + 1)
    return F.coalesce(F.map_from_entries(F.transform(first, lambda x: F.struct(F.lower(x["key"]), x["value"]))),
                      F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame, id_column: str = "record_id", url_column: str = "url", time_column: str = "captured_at",
                     kind_column: str = "kind", headers_column: str = "headers") -> DataFrame:
    """Resolve each revisit among ``captures``.

    ``kind_column`` is "response" for full responses and "revisit" for revisits; other
    kinds are ignored, as are other columns. Returns one row per revisit:
    ``id_column``, canonical_url, ``time_column``, outcome, response_id (the record with
    the body) and ``headers_column`` (merged). The outcome is "resolved"; "changed" if
    the entity tags, or without them the modification dates, differ; "unverified" if
    the records share no validator; or "missing" if there is no earlier response, as for
    revisits without address or time. Only resolved and unverified revisits have a
    response and its headers. Of records with the same time, the smaller id is earlier.
    """
    kind = F.lower(F.col(kind_column))
    rows = captures.where(kind.isin("response", "revisit")).select(
        F.col(id_column).alias("id"), canonical_url(F.col(url_column)).alias("address"), F.col(time_column).alias("time"),
        (kind == "revisit").alias("revisit"), header_map(F.col(headers_column)).alias("headers"))
    rows = rows.withColumn("full", F.when(~F.col("revisit"), F.struct("id", "headers")))
    found = latest_before(rows, "address", "time", ["id"], "full", "response").where("revisit")
    tag = lambda headers: F.regexp_replace(headers["etag"], r"^W/", "")
    old, new = F.col("response.headers"), F.col("headers")
    alike = F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])
    outcome = (F.when(F.col("response").isNull(), "missing").when(alike.isNull(), "unverified")
               .when(alike, "resolved").otherwise("changed"))
    update = F.map_filter(new, lambda name, value: name.isin(*PERMITTED) & value.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda name, value: ~F.array_contains(F.map_keys(update), name)), update)
    usable = F.col("outcome").isin("resolved", "unverified")
    return found.withColumn("outcome", outcome).select(
        F.col("id").alias(id_column), F.col("address").alias("canonical_url"), F.col("time").alias(time_column), "outcome",
        F.when(usable, F.col("response.id")).alias("response_id"), F.when(usable, merged).alias(headers_column))
