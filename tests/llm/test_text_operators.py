"""Packing, sharding, models, addresses, quotations and archives, over rows made up for the tests."""

import gzip
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourtally.llm import archives, language_model, packing, quality, quotes, sharding, url_reputation
from hourtally.plans.workspace import checkpoint_root, fresh_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", "two  spaces\n and\tmore ", "it's 12,5% é ß  x y <|endoftext|> z", "Word " * 3000, "same", "same"]


def _docs(spark, texts=TEXTS):
    rows = [(k if k < 8 else 7, t, None if k % 3 == 0 else f"s{k % 3}", k, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, bucket int, ids string")


def test_packing_round_trip(spark):
    coder = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(_docs(spark).repartition(3), VOCABULARY).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(TEXTS[:7]):
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[k])), "<u4").tolist()
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(len(p) for _, p in pieces[7]) == 2 * 4 * (len(coder.encode("same").ids) + 1)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(_docs(spark, []), VOCABULARY).count() == 0


def test_packing_at_target_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "QUANTA_PER_BIN", 50)
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('word ', 200) as text", "if(id % 4 = 0, 'rare', 'common') as source")
    rows = packing.pack_documents(docs, VOCABULARY, shares={"rare": 1, "common": 1}).collect()
    used, places = defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for r in rows:
        used[r.sequence_id][r.source] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()][:-1]
    rare = sum(r.length for r in rows if r.source == "rare")
    lasting = 2 * rare // 1024 - 1
    assert lasting > 20 and all(abs(used[k]["rare"] - 512) <= packing.QUANTUM for k in range(lasting))
    assert all(not used[k]["rare"] for k in range(lasting + 3, max(used)))
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    with pytest.raises(ValueError):
        packing.pack_documents(docs, VOCABULARY, shares={"rare": 0})


def test_packing_many_short_sources_leaves_little_padding(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('word ', cast(id % 60 as int)) as text", "concat('s', id) as source")
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    used = defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for parts in used.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    tokens = sum(r.length for r in rows)
    assert tokens == sum({r.doc_id: r.doc_tokens for r in rows}.values()) and tokens > 0.95 * 1024 * len(used)


def test_sharding_keeps_every_row_and_moves_only_into_a_new_shard(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 7 = 0, null, repeat('x', cast(id % 50 as int))) as text")
    rows = sharding.shard_documents(docs, shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(docs, shards=6).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)
    assert sharding.shard_documents(_docs(spark)).count() == len(TEXTS)
    assert sharding.shard_documents(_docs(spark, [])).count() == 0


def test_quality_on_held_out_texts(spark):
    good = "the quiet river runs past small green houses number {} ."
    rows = [(k, (good if k % 2 else "BUY!! NOW!! ### {} $$$").format(k), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.train_quality(docs.drop("quality"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, weights).collect()}
    assert all((scores[k] >= 0.3) == bool(k % 2) for k in range(300, 400))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(_docs(spark), weights).collect())


def test_language_model_base_score_and_gain(spark):
    texts = ["alpha beta gamma delta " * 20, "uno dos tres cuatro " * 20] * 30
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, "Unseen beta"])], "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 50).collect()}
    total, words = 50 * 81, 9
    base = lambda *counts: sum(np.log10((c + 1) / (total + words + 1)) for c in counts)
    assert rows[60].n_tokens == 1 and abs(rows[60].base_score - base(50)) < 1e-9
    assert rows[61].n_known == 2 and abs(rows[61].base_score - base(0, 500, 50)) < 1e-9
    assert rows[0].train_tokens == total
    assert all(rows[k].score > rows[k].base_score for k in range(50, 60))


def test_addresses(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    urls = {
        1: "http://WWW.Example.com/en/1?x#y", 2: "http://a.example.com/en/1", 3: "http://example.com/fr", 4: None, 5: "no address", 6: "http://bad.example.org/1", 7: "http://good.example.org?q",
        8: "http://notexample.com/en/", 9: "http://com",
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(f"http://{h}.example.org/{k}", int(h == "good")) for h in ("good", "bad") for k in range(200)], "url string, good int")
    rows = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert [(rows[k].rule, rows[k].verdict) for k in (1, 2, 3, 8)] == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("com/", "allow")]
    assert (rows[1].host, rows[1].path, rows[4].host, rows[5].path, rows[9].rule) == ("www.example.com", "/en/1", "", "", None)
    assert (rows[6].verdict, rows[7].verdict) == ("block", "allow")
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0), rules).count() == 0


def test_quotations(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "a", "Shall we meet?\nAt noon."), (1, 1, "b", "> Shall we meet?\n> At noon.\nYes, gladly."), (1, 2, "a", ">> shall we MEET?  at noon\n> Yes, gladly.\nFine."),
        (1, 3, "c", "A new matter."), (1, 4, "b", "> nobody wrote this\nWhat?"), (2, 0, "a", None), (None, 1, "a", "lost"), (1, 3, "c", "A new matter."),
    ]
    found = {(r.conv_id, r.turn): r for r in quotes.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == 6
    assert [found[1, k].reply_to for k in range(5)] == [None, 0, 1, None, None]
    assert [(found[1, k].thread, found[1, k].position, found[1, k].depth) for k in range(4)] == [(0, 0, 0), (0, 1, 1), (0, 2, 2), (3, 0, 0)]
    assert (found[1, 2].text, found[1, 2].n_quoted, found[1, 2].n_linked, found[1, 4].n_linked, found[2, 0].text) == ("Fine.", 2, 2, 0, "")


def test_quotations_in_part(spark):
    # Chat turns made up for the test.
    first = "Hello all.\nThe boat leaves at nine. Bring a coat.\nWho cooks?\nThanks."
    rows = [
        (1, 0, "a", first), (1, 1, "b", "Hello all.\nI sold the car.\nThanks."),
        (1, 2, "c", "> Who cooks?\nI do."), (1, 3, "d", "> The boat leaves\n> at nine.\nToo early."),
        (1, 4, "e", "> Hello all.\n> I sold the car.\n\n> Thanks.\nTo whom?"), (1, 5, "f", "> Hello all.\n> The boat leaves at nine. Bring a coat.\nYes.\n> Who cooks?\nNot me."),
        (1, 6, "g", "> Hello all.\n> These words come from somewhere else entirely.\nWhat?"),
    ]
    found = {r.turn: r for r in quotes.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [found[k].n_linked for k in range(7)] == [0, 0, 1, 1, 2, 2, 0]
    assert [found[k].reply_to for k in (0, 1, 2, 3, 5, 6)] == [None, None, 0, 0, 0, None]
    assert found[4].reply_to == 1


def _plain_sources(turns):
    """(turn, source) of each one-passage quotation, by comparing every pair of turns."""
    normal = lambda line: " ".join(line.lower().replace(".", " ").split())
    found = {}
    for turn, quoted, _ in turns:
        best = None
        for source, _, own in turns:
            if not quoted or source >= turn:
                continue
            body, whole = [normal(x) for x in quoted], " ".join(map(normal, quoted)) == " ".join(map(normal, own))
            share = sum(len(x) for x in body if x in {normal(y) for y in own}) / sum(map(len, body))
            if whole or share >= quotes.LEAST_SHARE:
                best = max(best or (False, 0, 0), (whole, 1 if whole else share, -source))
        found[turn] = None if best is None else -best[2]
    return found


def test_quotation_sources_equal_comparing_all_turns(spark):
    # Chat turns made up for the test; "Hello all" is in most of them and quoted by most.
    draw = np.random.default_rng(5)
    lines = ["Hello all", "Thanks", *(f"{w} {v} {w}" for w in ("red", "green", "violet") for v in ("boat", "car", "aeroplane"))]
    turns = []
    for k in range(120):
        pick = lambda n: [lines[i] for i in draw.choice(len(lines), n, replace=False, p=[0.4, 0.15, *[0.05] * 9])]
        turns.append((k, pick(int(draw.integers(0, 4))), pick(int(draw.integers(1, 5)))))
    rows = [(1, k, "a", "\n".join([*("> " + q for q in quoted), *own])) for k, quoted, own in turns]
    found = quotes.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in found} == _plain_sources(turns)


def test_quotations_store_less_than_the_messages(spark):
    # Chat turns made up for the test: each quotes all of the one before.
    draw = np.random.default_rng(6)
    words = ["".join(chr(97 + c) for c in draw.integers(0, 26, 7)) for _ in range(500)]
    said = ["\n".join(" ".join(draw.choice(words, 12)) for _ in range(40)) for _ in range(300)]
    rows = [(k // 10, k % 10, "a", ("> " + said[k - 1].replace("\n", "\n> ") + "\n" if k % 10 else "") + text) for k, text in enumerate(said)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = size()
    found = quotes.link_quotations(messages).collect()
    assert all(r.reply_to == (r.turn - 1 if r.turn else None) and r.text == said[r.conv_id * 10 + r.turn] for r in found)
    assert size() - before < sum(len(r[3]) for r in rows)


def test_quotations_of_many_lines_and_line_ends(spark):
    # Chat turns made up for the test.
    long = "\n".join(f"line {k}" for k in range(100_000))
    rows = [
        (1, 0, "a", long), (1, 1, "b", "> " + long.replace("\n", "\n> ") + "\nAll read."), (2, 0, "a", "One > two\r\n\r\n Three"),
        (2, 1, "b", " >\t> nobody said it\r> One > two\r\n>\r\n>  Three\r\n\r\n  Four\r\n>> nor this\nFive"),
    ]
    found = {(r.conv_id, r.turn): r for r in quotes.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1, 1].text, found[1, 1].reply_to, found[1, 0].text) == ("All read.", 0, long)
    assert (found[2, 1].text, found[2, 1].reply_to, found[2, 1].n_quoted, found[2, 1].n_linked) == ("\n  Four\nFive", 0, 3, 1)


def _archive(version, pages):
    """An ARC archive made up for the test."""
    tail = b"" if version == 1 else b" 200 - - 0 x.arc"
    about = f"{version} 0 test\nfields\n\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain" + tail + b" %d\n" % len(about) + about + b"\n"
    for url, date, body in pages:
        block = b"HTTP/1.0 200 OK\r\n\r\n" + body
        out += f"{url} 192.0.2.1 {date} text/html".encode() + tail + b" %d\n" % len(block) + block + b"\n"
    return out


def test_archives(spark, tmp_path):
    same = b"\xff\xfe not UTF-8 \r\n\r\nWARC/1.1\r\n" * 60
    (tmp_path / "one.arc").write_bytes(_archive(1, [("http://a/", 20000101000001, same), ("http://b/ c", 20000101000002, b""), ("http://c/", 20000101000003, b"small")]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(_archive(2, [("http://d/", 20000101000004, same), ("http://e/", 20000101000005, b"small")])))
    out = fresh_folder(spark, "test-warc")
    archives.convert_archives(spark, str(tmp_path), out)
    rows = {r.url: r for r in archives.read_archives(spark, out).collect()}
    assert {u: r.record_type for u, r in rows.items()} == {"http://a/": "revisit", "http://b/ c": "response", "http://c/": "response", "http://d/": "response", "http://e/": "response"}
    assert rows["http://a/"].refers_to == rows["http://d/"].record_id and rows["http://a/"].payload_bytes == len(same)
    with pytest.raises(ValueError):
        list(archives.arc_records(_archive(1, [("http://a/", 1, b"text")])[:-4]))
