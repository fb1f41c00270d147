"""Conversations from messages that quote each other.

Mail and forum archives often keep no thread ids, but replies quote what they answer.
Mail programs wrap quotes anew, so neighbouring lines of one quote level are joined, and
their sentences are hashed in a normal form and looked up among those that earlier
messages wrote themselves; so are single lines, for quotes of a part. The replies then form trees, and each message is returned
with its place in its conversation and without the quotes. All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscore.llm.asof import latest_before
from adscore.llm.grouping import stored

#: The line that mail programs put above a quote.
INTRODUCTION = r"^\s*(On|Am|Le|El)\b.{0,200}\b(wrote|schrieb|a écrit|escribió)\s*:\s*$"


#: Where a sentence ends.
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])\s*"


def quoted_passages(messages: DataFrame) -> DataFrame:
    """A row for each sentence and each line of (id, sent, text) that is not blank: its
    quote level (0: the author's own), its length, and the hash of its normal form, in
    small letters without white space. A sentence goes on over line ends until the quote
    level changes or a blank line comes."""
    marks = r"^(?:\s*>)*"
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(INTRODUCTION)), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, marks, 0), r"[^>]", "")).alias("level"),
        F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, marks, ""), r"[\s\x01\x02]+", " "))).alias("body")))
    rows = messages.select("id", "sent", lines.alias("lines"))
    # Each line after the one before it: "\x01" starts a passage, "\x02" ends its level.
    before = F.concat(F.array(F.struct(F.lit(-1).alias("level"), F.lit("").alias("body"))), F.col("lines"))
    joined = F.zip_with("lines", before, lambda line, last: F.when(line["body"] == "", "").when(
        (last["level"] == line["level"]) & (last["body"] != ""), F.concat(F.lit("\n"), line["body"])).otherwise(
        F.concat(F.lit("\x01"), line["level"].cast("string"), F.lit("\x02"), line["body"])))
    passages = rows.select("id", "sent", F.explode(F.split(F.array_join(joined, ""), "\x01")).alias("passage")).where("passage <> ''")
    passages = passages.select("id", "sent", F.substring_index("passage", "\x02", 1).cast("int").alias("level"),
                               F.substring_index("passage", "\x02", -1).alias("body"))
    units = F.array_distinct(F.concat(F.split("body", "\n"), F.split(F.translate("body", "\n", " "), SENTENCE_END)))
    return (passages.select("id", "sent", "level", F.explode(units).alias("unit"))
            .withColumn("unit", F.regexp_replace("unit", r"\s+", "")).where("unit <> ''")
            .select("id", "sent", "level", F.length("unit").alias("chars"), F.xxhash64("unit").alias("passage")))


def reply_links(messages: DataFrame) -> DataFrame:
    """(id, reply_to): for each message that quotes an earlier one, the message that it
    answers. The least nested quote with a known origin decides; of several origins there,
    the one with the sentence that the fewest messages wrote, then the longer one. So a
    notice below many messages does not decide while anything else is quoted.

    Of messages that share an id, only the first one's quotes count: each link then leads
    to an id that began earlier, and no chain of links comes back to its start.
    """
    lines = stored(quoted_passages(messages).withColumn("origin", F.when(F.col("level") == 0, F.col("id"))), "passages")
    lines = lines.withColumn("own", F.col("level") == 0)
    found = latest_before(lines, "passage", "sent", ["id", "own"], "origin", "source").where("level > 0 and source <> id")
    writers = lines.where("own").groupBy("passage").agg(F.count("*").alias("writers"))
    votes = found.join(writers, "passage").groupBy("id", "sent", "level", "source").agg(F.min("writers").alias("writers"), F.sum("chars").alias("chars"))
    first = messages.groupBy("id").agg(F.min("sent").alias("sent"))
    return votes.join(first, ["id", "sent"]).groupBy("id").agg(
        F.max_by("source", F.struct(-F.col("level"), -F.col("writers"), "chars", "source")).alias("reply_to"))


def thread_roots(links: DataFrame) -> DataFrame:
    """(id, root, depth) for every message with a link. Each round doubles the distance
    over which a message sees, so deep threads take few rounds, and only messages that do
    not see their first message yet take part."""
    roots = links.select(F.col("reply_to").alias("id")).join(links, "id", "left_anti").distinct()
    state = stored(links.select("id", F.col("reply_to").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("done"))
                   .union(roots.select("id", "id", F.lit(0).cast("long"), F.lit(True))), "threads")
    while not (open_rows := state.where("not done")).isEmpty():
        above = state.toDF("root", "above", "more", "above_done")
        moved = open_rows.join(above, "root").select("id", "above", F.col("depth") + F.col("more"), "above_done")
        state = stored(state.where("done").union(moved), "threads")
    return state.drop("done")


def reply_conversations(messages: DataFrame, id_column: str = "message_id", time_column: str = "sent",
                        text_column: str = "text") -> DataFrame:
    """Link messages by their quotes and return them as conversations.

    Returns one row per input row: ``id_column``, conversation_id (the id of the first
    message), reply_to, depth (0 for the first message), ``time_column`` and
    ``text_column`` without quotes. Sorted by conversation_id, depth and time, every
    message follows the one that it answers. A message that quotes nothing known starts
    a conversation, as do null and empty texts and messages without an id or a time;
    rows that repeat an id have the same place. Other columns are ignored.
    """
    rows = messages.select(F.col(id_column).alias("id"), F.col(time_column).alias("sent"), F.col(text_column).alias("text"))
    links = stored(reply_links(rows.where("id is not null and sent is not null")), "reply-links")
    places = thread_roots(links).join(links, "id", "left")
    own = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(r"^\s*>") & ~line.rlike(INTRODUCTION))
    text = F.regexp_replace(F.array_join(own, "\n"), r"\s+$", "")
    return (rows.join(places, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("root", "id").alias("conversation_id"), "reply_to",
                    F.coalesce("depth", F.lit(0)).alias("depth"), F.col("sent").alias(time_column), text.alias(text_column)))
