"""Spelling variants, fuzzy fingerprints and periodic runs against brute force, over rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from hourtally.llm import fuzzy_duplicates, repetition, spelling
from tests.llm.test_duplicates import _docs


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected_variants(texts, least_length, least_count):
    counts = Counter(w for t in texts for w in (t or "").split())
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    forms = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    expected = {}
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        expected[w] = (forms.get(w), root, n, len(near[w]), words[forms[w]] if w in forms else None)
    return expected


@pytest.mark.parametrize("least_length", [2, 5])
def test_spelling_variants_match_brute_force(spark, monkeypatch, least_length):
    monkeypatch.setattr(spelling, "LIST_WORDS", 8)
    dice = random.Random(least_length)
    letters = "ab" if least_length == 2 else "abé"
    words = ["".join(dice.choice(letters) for _ in range(dice.randrange(1, 9))) for _ in range(400)]
    texts = [" ".join(dice.choices(words, k=200)) for _ in range(20)] + [None, "", "a" * 300 + " " + "a" * 301, "a" * 300 + " " + "a" * 301]
    found = spelling.spelling_variants(_docs(spark, list(enumerate(texts))), least_length=least_length, least_count=2).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == _expected_variants(texts, least_length, 2)


def test_spelling_of_letters_and_empty_tables(spark):
    rows = [(1, "Straße, STRAßE! straße2straße Ārc×x ÄÖ"), (2, "12 34")]
    found = {r.word: r.n for r in spelling.count_words(_docs(spark, rows)).collect()}
    assert found == {"straße": 4, "rc×x": 1, "ÄÖ": 1}
    assert spelling.spelling_variants(_docs(spark, [])).count() == 0
    assert spelling.spelling_variants(_docs(spark, rows)).collect()[0].root == "straße"
    with pytest.raises(ValueError):
        spelling.spelling_variants(_docs(spark, rows), least_length=1)


def test_codewords_near_values_one_bit_apart():
    values = np.random.default_rng(3).integers(0, 1 << 23, 5000)
    nearest = fuzzy_duplicates.codewords(values)[:, 0]
    for bit in range(23):
        assert (fuzzy_duplicates.codewords(values ^ (1 << bit)) == nearest[:, None]).any(axis=1).all()


def _expected_components(prints):
    part = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if part[a] < part[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    part[b], changed = part[a], True
    return part


@pytest.mark.parametrize("paired", [2, 256])
def test_fingerprint_links_match_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(fuzzy_duplicates, "PAIRED", paired)
    dice, prints = random.Random(8), {}
    for group in range(6):
        value = dice.getrandbits(64)
        for k in range(40):
            prints[100 * group + k] = value
            for _ in range(dice.randrange(1, 4)):
                value ^= 1 << dice.randrange(64)
    signed = [(i, v - (v >> 63 << 64)) for i, v in prints.items()]
    links = fuzzy_duplicates._links(spark.createDataFrame(signed, "node long, bits long")).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    part = {i: i for i in prints}
    for _ in prints:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    assert part == _expected_components(prints)


def test_fingerprints_of_texts(spark):
    rows = [(5, "One two  three\tfour"), (3, "one TWO three four"), (4, None), (2, " \n"), (1, "one two"), (None, "one two"), (None, "alone here")]
    found = [tuple(r) for r in fuzzy_duplicates.fuzzy_duplicates(_docs(spark, rows)).collect()]
    short = f"{xxhash.xxh64_intdigest('one two', 42):016x}"
    both = f"{xxhash.xxh64_intdigest('one two three', 42) & xxhash.xxh64_intdigest('two three four', 42):016x}"
    alone = f"{xxhash.xxh64_intdigest('alone here', 42):016x}"
    assert Counter(found) == Counter([(5, both, 3), (3, both, 3), (4, "0" * 16, 2), (2, "0" * 16, 2), (1, short, 1), (None, short, 1), (None, alone, None)])
    assert fuzzy_duplicates.fuzzy_duplicates(_docs(spark, [])).count() == 0


def _plain_runs(words, least_words=2, least_periods=2):
    """Every maximal stretch for each period, smallest periods first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for k in range(len(words) - period + 1):
            same = k + period < len(words) and words[k] == words[k + period]
            if same and start is None:
                start = k
            elif not same and start is not None:
                if k + period - start >= max(least_words, least_periods * period):
                    found.setdefault((start, k + period - start), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force():
    dice = random.Random(4)
    for _ in range(600):
        words = [dice.randrange(dice.choice([1, 2, 3, 9])) for _ in range(dice.randrange(40))]
        if dice.random() < 0.4 and words:
            words = (words[: dice.randrange(1, 8)] * 12)[: len(words)]
        assert [tuple(r) for r in repetition.find_runs(np.array(words, int)).tolist()] == [r for r in _plain_runs(words) if _smallest(r, words)]
        text = [b"%d" % w for w in words]
        assert [tuple(r) for r in repetition.text_runs(text).tolist()] == _plain_runs(text, 6, 4)


def _smallest(run, words):
    start, length, period = run
    return not any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))


def test_texts_without_their_runs(spark):
    # Repetitive texts made up for the test.
    rows = [(1, "so " + "very " * 6 + "good"), (2, "a b " * 4 + "a c"), (3, None), (4, ""), (5, "Very very very very very very"), (6, "x\ty " * 30_000), (6, "a b c")]
    found = repetition.periodic_runs(_docs(spark, rows)).collect()
    got = Counter((r.doc_id, tuple((x.start, x.length, x.period) for x in r.runs), r.collapsed) for r in found)
    assert got == Counter([
        (1, ((1, 6, 1),), "so very good"), (2, ((0, 9, 2),), "a b c"), (3, (), ""), (4, (), ""), (5, (), "Very very very very very very"), (6, ((0, 60_000, 2),), "x y"), (6, (), "a b c"),
    ])
    assert repetition.periodic_runs(_docs(spark, [])).count() == 0
