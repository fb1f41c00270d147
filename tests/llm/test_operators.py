"""Each operator against a plain version of it, on small made-up rows with odd ones."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adscore.llm import bpe, decontamination, fertility, grouping, line_crf, line_dedup, ngram_join, quotes, revisits, secret_scan, toxicity
from adscore.llm.grouping import SHUFFLE_CLEANUP, components, stored
from llm_texts import prose

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "x"), (904, "word " * 30_000), (None, "one two three four five six")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


def test_stored_rows_leave_no_shuffle_files(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("/shuffle_")
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    assert files() <= before and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert rows.count() == 7


def test_ngram_join_equals_comparison_of_all_pairs(frame):
    texts = {i: prose(i, 80) for i in range(1, 30)}
    for i in range(30, 60):  # near copies of three texts, with one to four changed words
        words = texts[i % 3 + 1].split()
        for j in range(i % 4 + 1):
            words[(i * 7 + j * 19) % 80] = f"new{i}"
        texts[i] = " ".join(words)
    texts |= {61: texts[5].upper(), 62: "a b", 63: "A b", 64: "", 65: None}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r[0]: (r[1], r[2]) for r in ngram_join.near_duplicates(frame(texts), size=4, percent=85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in texts}


def test_linked_sets_share_a_key():
    make = np.random.default_rng(5)
    counts = make.integers(1, 100, ngram_join.CLASSES)
    for share in (0.0, 0.5, 0.9, 1.0):  # of frequent classes
        frequent = counts > 100 * (1 - share)
        for _ in range(400):
            percent, n = int(make.choice([51, 80, 85, 95])), int(make.integers(2, 400))
            a = np.unique(make.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
            for gone in range(n):  # the most different set that still links, by loss or by exchange
                new = make.integers(0, 1 << 63, gone // 2 * int(make.integers(0, 2)), np.uint64)
                if 100 * (n - gone) < percent * (n + len(new)):
                    break
                b = np.unique(np.concatenate([make.permutation(a)[gone:], new]))
            keys = [ngram_join.prefix_keys(x, counts, frequent, percent) for x in (a, b)]
            assert np.array_equal(a, b) or len(np.intersect1d(*keys)), (n, len(b), percent, share)


def test_long_near_copies_are_linked(frame):
    long = prose(1, 540).split()  # its bitmap has twice as many bits as that of the shorter copy
    texts = {1: " ".join(long), 2: " ".join(long[:500]), 3: " ".join(["new", *long[1:]]), 4: prose(2, 540), 5: " ".join(long[:400])}
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(frame(texts), size=4, percent=85).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    bits = ngram_join.parity_bitmap(np.arange(700, dtype=np.uint64))
    assert len(bits) == 16 and np.bitwise_count(ngram_join.folded_bitmap(bits).view(np.uint64)).sum() == 512 - (700 - 512)


def test_ngram_join_takes_odd_and_empty_tables(frame):
    found = ngram_join.near_duplicates(frame(ODD + ODD[:1])).collect()
    assert len(found) == len(ODD) + 1 and all(r[2] == r[0] for r in found)
    assert ngram_join.near_duplicates(frame([])).count() == 0


def test_lines_stand_once(frame):
    line, other = prose(1, 30), prose(2, 30)
    changed = line.replace(line.split()[9], "changed", 1)
    texts = [(1, f"{line}\nShort line."), (2, f"{other}\n{changed.upper()}!\nShort line."), (3, line), *ODD]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(texts)).collect()}
    assert found[1] == texts[0][1] and found[2] == f"{other}\nShort line." and found[3] == ""
    assert all(found[i] == text for i, text in ODD)
    assert line_dedup.without_repeated_lines(frame([])).count() == 0


def test_lines_with_a_fifth_of_their_words_replaced_are_found(frame):
    texts, make = {}, np.random.default_rng(4)
    for i in range(80):
        words = prose(1000 + i, [10, 14, 25, 60][i % 4]).split()
        texts[i] = " ".join(words)
        for place in make.choice(len(words), len(words) // 5, replace=False):
            words[place] = f"new{i}x{place}"
        texts[100 + i] = " ".join(words)
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(texts)).collect()}
    assert found == {i: text if i < 100 else "" for i, text in texts.items()}


def test_rows_with_one_id_keep_their_own_lines(frame, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_AT_ONCE", 2)
    line, own, other = prose(1, 30), prose(2, 30), prose(3, 30)
    texts = [(1, f"{own}\n{line}"), (2, f"{line}\n{other}"), (2, f"{own}\n{prose(4, 30)}"), (2, None), (None, line)]
    rows = frame(texts).selectExpr("*", "'x' AS id", "'y' AS `lines`", "'z' AS digest", "1 AS `a.b`")
    found = line_dedup.without_repeated_lines(rows)
    assert found.columns == rows.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(
        [(1, texts[0][1]), (2, other), (2, prose(4, 30)), (2, None), (None, line)], key=repr)
    assert {(r.id, r["lines"], r.digest, r["a.b"]) for r in found.collect()} == {("x", "y", "z", 1)}


def test_short_licence_lines_stand_once(frame):
    licence = "Licensed under the Apache License, Version 2.0."
    texts = {1: f"Usage\n{licence}", 2: f"Usage\n{licence}\nAll rights reserved", 3: f"{licence.upper()}\nAll rights reserved.\nNo rights reserved"}
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(texts)).collect()}
    assert found == {1: texts[1], 2: "Usage\nAll rights reserved", 3: "No rights reserved"}


def test_frequent_runs_make_keys_in_pairs_only():
    words, ends = np.arange(40, dtype=np.uint64) % np.uint64(20), np.array([20, 40])
    for frequent in (False, True):
        keys, line = line_dedup.run_keys(words, ends - 20, ends, np.full(line_dedup.CLASSES, frequent))
        assert np.bincount(line).tolist() == [66 if frequent else 12] * 2
        assert np.array_equal(keys[line == 0], keys[line == 1])


def test_frequent_runs_are_counted_in_every_document(frame):
    lines = "\n".join(f"one two three w{i} x{i} y{i} z{i}" for i in range(600))  # made up for the test
    for i in range(3):
        assert line_dedup.frequent_runs(frame({i: lines}).toDF("id", "text", "lang", "source", "n_chars"), 5).sum() == 1


def test_edit_similarity_is_exact():
    def common(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        return int(table[-1, -1])
    make = np.random.default_rng(3)
    for _ in range(300):
        a, b = (make.integers(0, 4, make.integers(1, 14)).tolist() for _ in range(2))
        assert line_dedup.edit_similar(a, b, 0.8) == (2 * common(a, b) >= 0.8 * (len(a) + len(b)) - 1e-9)


def test_benchmark_items_are_found(frame, spark):
    items = {i: prose(100 + i, 20 + i) for i in range(8)} | {8: None, 9: "", 10: "two words"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = [(i, f"{prose(i, 50)} {items[i].upper()}. {prose(i + 50, 40)}") for i in range(8)]
    texts += [(20, prose(20, 200)), (21, "here are two words indeed"), *ODD]
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(frame(texts), benchmark).collect()}
    assert found == {(i, i) for i in range(8)} | {(21, 10)}
    assert decontamination.benchmark_matches(frame(texts), benchmark.limit(0)).count() == 0


def test_base_rules_equal_a_plain_count(frame):
    texts = dict([(1, prose(1, 40)), (2, f"{prose(2, 12)}\n" * 4), (3, "a* b# \n\n c|"), *ODD[:5]])
    rows = {r.doc_id: r for r in fertility.quality_rules(frame(texts), fertility.default_vocabulary()).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = {run for run in runs if runs.count(run) > 1} if len(words) < 1000 else set(runs)
        again = len({j + k for j, run in enumerate(runs) if run in often for k in range(8)})
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), again)
        assert r.base_failed == (len(words) < 20 or 100 * again > 30 * len(words))
    assert rows[1].kept and not rows[2].kept


def test_texts_that_fit_the_vocabulary_badly_are_rejected(frame):
    texts = {i: prose(i, 100 + i) for i in range(100)}
    bad = {200: prose(200, 150).upper(), 201: prose(201, 150).replace(" ", "*** "), 202: prose(202, 150).replace("a", "\u00c3\u00a9")}  # spoilt on purpose
    rows = {r.doc_id: r for r in fertility.quality_rules(frame(texts | bad), fertility.default_vocabulary()).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert not any(rows[i].kept for i in bad)
    assert sum(rows[i].kept for i in texts) >= 95


def test_codec_equals_the_library_and_round_trips():
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer()
    library, own = Tokenizer.from_file(path), bpe.codec(path)
    for text in ["", " \n", "It's ÉTÉ 42!", "x" * 3000, "abcab" * 400, "日本語 한국어", "<|endoftext|>a", prose(5, 300)]:
        ids = library.encode(text, add_special_tokens=False).ids
        found = own.encode(text)
        assert np.frombuffer(found, "<u4").tolist() == ids
        assert own.tokens(found) == library.decode(ids, skip_special_tokens=False)
    plain = "hello brave new wörld "
    assert own.text(own.encode(plain)) == plain


def test_codec_steps_back_from_tokens_that_were_too_long():
    from tokenizers import Tokenizer
    path, pick = bpe.default_tokenizer(), random.Random(3)
    library, own = Tokenizer.from_file(path), bpe.Codec(path)
    words = ["".join(pick.choices("aehinrstéß*", k=pick.randint(1, 34))) for _ in range(3000)]
    assert [np.frombuffer(own.encode(word), "<u4").tolist() for word in words] == [
        library.encode(word, add_special_tokens=False).ids for word in words]


def test_encoded_texts_decode_to_text(frame):
    plain = "hello brave new wörld 日本 "
    rows = {r.doc_id: r.decoded for r in bpe.encoded(frame({1: plain, 2: None, 3: "<|endoftext|>a"}), bpe.default_tokenizer()).collect()}
    assert (rows[1], rows[2]) == (plain, "") and rows[3].endswith("a ")


def test_secrets_by_ownership(frame):
    copied, own = "token=abcDEF123456example", "password: 'Xy12zz9988qqwwee'"
    texts = [*((i, f"see {copied} here") for i in range(6)), (7, f"é {own}"), (8, "AKIA" + "A" * 16 + " 0123456789abcdef0"), *ODD]
    rows = {r.doc_id: r.found for r in secret_scan.secrets(frame(texts)).collect()}
    assert [(x.kind, x.start, x.end, x.live) for x in rows[7]] == [("assign", 2, 2 + len(own) - 1, True)]
    assert not rows[0][0].live and [x.kind for x in rows[8]] == ["access", "hex"]
    assert all(rows[i] == [] for i, _ in ODD)


def test_a_secret_of_one_owner_stays_live_in_many_documents(frame):
    token = "Zq81LmX04bTr77KpWv_92sHy"  # made up for this test
    texts = {3 * i: f"see {token} here" for i in range(25)}
    rows = secret_scan.secrets(frame(texts)).collect()
    assert len(rows) == 25
    assert all([(x.kind, x.owners, x.repositories, x.live) for x in r.found] == [("token", 1, 25, True)] for r in rows)


def test_models_learn_and_take_odd_rows(frame, spark):
    bad = lambda i: "\n".join("### " + " $$$ ".join(prose(i + j, 8).upper().split()) for j in range(3))
    texts = [(i, prose(i, 60) + "." if i % 3 else bad(i)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    scores = line_crf.quality_scores(frame(texts + ODD), labels).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in scores if r.doc_id is not None and r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == 206
    texts = [(i, prose(i, 60) + (" vile nasty rotten " if i % 4 == 0 else " ") + prose(i + 500, 30)) for i in range(200)]
    rows = toxicity.toxicity(frame(texts + ODD), labels).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in rows if r.doc_id is not None and r.doc_id < 200)
    text, passage = texts[0][1], next(r for r in rows if r.doc_id == 0).passages[0]
    assert "vile nasty rotten" in text[passage.start:passage.end]
    assert toxicity.toxicity(frame(ODD), labels.limit(0)).count() == len(ODD)


def test_segments_are_maximal():
    assert toxicity.segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_conversations_from_quotes(spark):
    rows = [(1, 10, "How are you today?\nI am fine."), (2, 20, "Good, thanks.\n\nOn Monday A wrote:\n> How are you today?"),
            (3, 30, "Glad.\n> Good, thanks.\n>> How are you today?"), (4, 40, "Something else"), (5, 50, None), (None, 60, "> Good, thanks."), (7, None, "a")]
    found = {r.message_id: r for r in quotes.reply_conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert [(found[i].conversation_id, found[i].reply_to, found[i].depth) for i in (1, 2, 3, 4)] == [(1, None, 0), (1, 1, 1), (1, 2, 2), (4, None, 0)]
    assert (found[2].text, found[3].text) == ("Good, thanks.", "Glad.") and len(found) == 7


def test_wrapped_quotes_find_their_source(spark):
    # made-up messages; the replies quote with other line ends
    rows = [(1, 10, "Dear all,\n\nthe meeting on Friday moves to the large\nroom upstairs. Please bring your notes."),
            (2, 20, "Fine.\n\n> the meeting on Friday\n> moves to the large room\n> upstairs. Please bring\n> your notes."),
            (3, 30, "Why?\n> Fine.\n>> the meeting on Friday moves\n>> to the large room upstairs."),
            (4, 40, "Which ones?\n> Please\n> bring your notes."), (5, 50, "今日は会議が\nあります。"), (6, 60, "はい\n> 今日は会\n> 議があります。")]
    found = {r.message_id: r for r in quotes.reply_conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert {i: r.reply_to for i, r in found.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: 5}


def test_a_shared_notice_does_not_decide_the_reply(spark):
    # made-up messages, all with the same notice below
    notice = "This message is confidential and meant for its addressee alone. Please delete it if you are not."
    quoted = f"> Shall we meet?\n> {notice}"
    rows = [(1, 10, f"Shall we meet?\n{notice}"), (2, 20, f"The printer is broken.\n{notice}"), (3, 30, f"Yes.\n{quoted}\n{notice}")]
    found = quotes.reply_conversations(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    assert {r.message_id: r.reply_to for r in found.collect()} == {1: None, 2: None, 3: 1}


def test_repeated_message_ids_end(spark):
    # made-up messages; the later ones of an id quote what answers the first one
    rows = [(1, 10, "A first thought."), (1, 20, "More.\n> A first thought."), (2, 30, "An answer.\n> A first thought."),
            (1, 40, "Thanks.\n> An answer."), (3, 50, "Bye.\n> Thanks.")]
    found = quotes.reply_conversations(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    assert sorted((r.message_id, r.sent, r.reply_to, r.depth, r.conversation_id) for r in found.collect() if r.message_id > 1) == [
        (2, 30, 1, 1, 1), (3, 50, 1, 1, 1)]


def test_revisits_take_the_latest_earlier_response(spark):
    headers = lambda tag, more="a": {"ETag": tag, "X-More": more, "Date": more}
    rows = [(1, "http://www.a.org/x/", 1, "response", headers("t1")), (2, "https://A.org/x#top", 5, "response", headers("t2")),
            (3, "http://a.org/x?utm_source=q", 3, "revisit", headers("t1", "b")), (4, "http://a.org/x", 9, "revisit", headers("t1")),
            (5, "http://b.org/", 9, "revisit", None), (6, None, None, "revisit", {}), (7, "http://a.org/x", 9, "revisit", {"Date": "c"})]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at long, kind string, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None), 7: ("unverified", 2)}
    assert found[3].headers == {"etag": "t1", "x-more": "a", "date": "b"}


@pytest.mark.parametrize("at_once", [1, 1 << 19])
def test_keys_of_one_item_go_and_all_others_stay(spark, monkeypatch, at_once):
    monkeypatch.setattr(grouping, "KEYS_AT_ONCE", at_once)
    items = [("a", [1, 2, -7]), ("b", [2, 3]), ("c", [2, 4, -7]), ("d", []), ("e", [5]), ("e", [5])]
    found = grouping.shared_keys(spark.createDataFrame(items, "node string, keys array<long>").repartition(3)).collect()
    assert sorted(map(tuple, found)) == [(-7, "a"), (-7, "c"), (2, "a"), (2, "b"), (2, "c")]


def test_tables_for_a_block_are_deleted_after_it(spark):
    with grouping.stored_meanwhile(spark.range(5), "for-a-block") as kept:
        folder = kept.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert kept.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))


def test_no_link_is_lost_where_keys_have_the_same_items(spark):
    rows = [(key, node) for key in range(40) for node in (1, 2, 3)] + [(50, 3), (50, 4), (51, 1), (51, 2), (51, 5)]
    sketches = spark.createDataFrame([(i, (i,)) for i in range(1, 6)], "node long, sketch struct<n: long>")
    tested = []

    def verify(pairs):
        tested.extend(map(tuple, pairs.collect()))
        return pairs.where("b <> 5")

    keys = grouping.stored_keys(spark.createDataFrame(rows, "key long, node long"), sketches)
    groups = grouping.linked_groups(*keys, lambda a, b: F.lit(True), verify)
    assert dict(map(tuple, groups.collect())) == {1: 1, 2: 1, 3: 1, 4: 1}
    assert {(1, 2), (1, 3), (3, 4), (1, 5), (2, 5)} == set(tested)
