"""Exact and near-duplicate search against brute force, over rows made up for the tests."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from hourtally.llm import near_duplicates as near_duplicates_module
from hourtally.llm.decontaminate import benchmark_passages, drop_contaminated
from hourtally.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from hourtally.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, grp string, key string, component string, digest string"


def _docs(spark, rows):
    """Documents with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], SCHEMA)


def _edited(words, edits, dice):
    words = list(words)
    for _ in range(edits):
        words[dice.randrange(len(words))] = f"new{dice.randrange(40)}"
    return " ".join(words)


def _odd_texts():
    dice = random.Random(5)
    base = [f"w{dice.randrange(300)}" for _ in range(120)]
    rows = [(k, _edited(base, dice.randrange(9), dice)) for k in range(10, 90)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "x " * 30_000), (8, "X " * 30_001), (9, None)]
    return rows


def _expected(rows, size, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        words = (text or "").translate(lower).split()
        n = min(size, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    part = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if part[a] < part[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[b], changed = part[a], True
    return {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rows = _odd_texts()
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicates(_docs(spark, rows), shingle_words=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(rows, size, percent)


def test_a_large_group_of_loosely_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "PAIRS_PER_MEMBER", 8)
    dice = random.Random(9)
    base = [f"w{k}" for k in range(150)]
    rows = [(k, _edited(base, 3 + dice.randrange(9), dice)) for k in range(220)]
    found = near_duplicates(_docs(spark, rows), shingle_words=5, percent=80).collect()
    expected = _expected(rows, 5, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected
    assert 20 < len({part for _, part, _ in expected.values()}) < 220


def test_edited_copies_are_compared_with_their_least_edited_text_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "PAIRS_PER_MEMBER", 2)
    pairs, stored = [], near_duplicates_module.stored

    def counted(table, purpose):
        result = stored(table, purpose)
        if purpose == "stars":
            pairs.append(result.count())
        return result

    monkeypatch.setattr(near_duplicates_module, "stored", counted)
    dice = random.Random(4)
    base = [f"w{k}" for k in range(150)]
    rows = [(500, " ".join(base))] + [(k, _edited(base, 4 + dice.randrange(7), dice)) for k in range(80)]
    found = near_duplicates(_docs(spark, rows), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(rows, 3, 85)
    # One comparison for nearly every text, not one for each group that it is in.
    assert 0 < pairs[0] <= 2 * len(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(_docs(spark, [])).count() == 0
    kept = drop_near_duplicates(_docs(spark, [(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f")]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "None"] and kept.columns[-1] == "digest"


def test_exact_duplicates(spark):
    rows = [(1, "Abc"), (2, "aBC"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "x" * 100_000), (8, "X" * 100_000), (8, "X" * 100_000)]
    found = exact_duplicates(_docs(spark, rows).repartition(5), keep="largest").collect()
    assert len(found) == len(rows)
    winners = {1: 2, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6, 7: 8, 8: 8}
    assert {r.doc_id: r.keep_id for r in found} == winners
    assert sorted(r.doc_id for r in found if r.kept) == [2, 4, 5, 6, 8]
    assert {r.group_size for r in found if r.doc_id in (7, 8)} == {3}
    assert {r.text_sha256 for r in found if r.doc_id == 1} == {hashlib.sha256(b"abc").hexdigest()}
    kept = drop_exact_duplicates(_docs(spark, rows), keep="largest")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 8] and kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert exact_duplicates(_docs(spark, [])).count() == 0


def test_benchmark_passages(spark):
    dice = random.Random(3)
    item = [f"word{dice.randrange(500)}x{dice.randrange(9)}" for _ in range(50)]
    other = " ".join(f"other{dice.randrange(500)}" for _ in range(400))
    changed = [*item[:20], "changed", *item[21:]]
    rows = [
        (1, other), (2, f"{other} {' '.join(item).upper()}! {other}"), (3, ", ".join(changed)), (4, " ".join(item[:25])), (5, None), (6, ""), (7, "tiny item"), (2, " ".join(item)),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "!"), (4, "Tiny item")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(_docs(spark, rows[:-1]), benchmark).collect()}
    # One changed word of fifty breaks five of 46 shingles: 41 / 51 is above the threshold.
    assert set(found) == {(2, 1), (3, 1), (7, 4)}
    assert (found[2, 1].first_word, found[2, 1].n_words, found[2, 1].similarity) == (400, 50, 1.0)
    assert abs(found[3, 1].similarity - 41 / 51) < 1e-9
    assert sorted(r.doc_id for r in drop_contaminated(_docs(spark, rows[:-1]), benchmark).select("doc_id").collect()) == [1, 4, 5, 6]
    assert benchmark_passages(_docs(spark, []), benchmark).count() == 0
    assert benchmark_passages(_docs(spark, rows), benchmark.where(F.lit(False))).count() == 0


def _best_window(words, item, similarity=0.8):
    """(first_word, n_words, similarity) of the best window, trying every start."""
    grams = lambda w: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4)))
    wanted, best = grams(item), None
    for start in range(1 - len(item), len(words)):
        window = words[max(0, start) : start + len(item)]
        have = grams(window)
        alike = (sum((have & wanted).values()) / sum((have | wanted).values()), -max(0, start), len(window))
        best = max(best or alike, alike)
    return (-best[1], best[2], best[0]) if best and best[0] >= similarity else None


def test_benchmark_passages_at_the_edges_match_brute_force(spark):
    dice = random.Random(11)
    draw = lambda n, of=900: [f"w{dice.randrange(of)}" for _ in range(n)]
    items = {1: draw(50), 2: draw(59), 3: draw(14), 4: draw(7), 5: draw(3), 6: draw(40, 2), 7: draw(200)}
    texts = [items[1][:-1], items[1][:25] + items[1][26:], draw(80) + items[1][:-4], items[1][5:] + draw(80), items[2][:9] + ["x", "y"] + items[2][11:], items[7][100:] + items[7][:100]]
    for item in items.values():
        for _ in range(25):
            part = item[dice.choice([0, 0, 1, 3, 8]) : len(item) - dice.choice([0, 0, 1, 3, 8])]
            for _ in range(dice.randrange(3)):
                at = dice.randrange(len(part) + 1)
                part = part[:at] + draw(dice.randrange(2)) + part[at + dice.randrange(2) :]
            texts.append(draw(dice.choice([0, 0, 30])) + part + draw(dice.choice([0, 0, 30])))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = benchmark_passages(_docs(spark, [(k, " ".join(t)) for k, t in enumerate(texts)]), benchmark).collect()
    expected = {(k, i): best for k, t in enumerate(texts) for i, item in items.items() if (best := _best_window(t, item))}
    assert {(k, 1) for k in range(4)} | {(4, 2), (5, 7)} <= set(expected)
    assert {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.similarity) for r in found} == expected
