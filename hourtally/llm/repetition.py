"""Periodic runs of words within documents, and texts without them.

A run is a stretch of words that repeats with its smallest period and cannot be
extended.  Every run has a Lyndon root: for one of two opposite word orders, the
longest Lyndon word that starts there.  So each word gives two candidates, which
are extended to both sides by longest common extensions.  These come from
suffix trees of the words and of their reversal, built by Ukkonen's algorithm:
how far two positions agree is the depth of their leaves' lowest common
ancestor, the smallest depth between them on a tour of the tree, looked up in
constant time.

A run that repeats its period often enough repeats each of its five-word
windows.  Only stretches of such windows are searched, which leaves out nearly
all ordinary prose.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.words import ngram_hashes

# A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
WINDOW = 5
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_tree(text: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Children by first symbol, and the text span of the edge into each node; the last symbol must be unique."""
    size = len(text)
    children, first, last, link = [{}], [0], [0], [0]
    node = edge = matched = pending = 0
    for at, symbol in enumerate(text):
        pending += 1
        unlinked = 0
        while pending:
            if not matched:
                edge = at
            child = children[node].get(text[edge])
            if child is None:
                children[node][text[edge]] = len(first)
                target = node
            else:
                length = last[child] - first[child]
                if matched >= length:
                    node, edge, matched = child, edge + length, matched - length
                    continue
                middle = first[child] + matched
                if text[middle] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    matched += 1
                    break
                target = len(first)
                children.append({text[middle]: child, symbol: target + 1})
                first.append(first[child])
                last.append(middle)
                link.append(0)
                children[node][text[edge]] = target
                first[child] = middle
            children.append({})
            first.append(at)
            last.append(size)
            link.append(0)
            if unlinked:
                link[unlinked] = target
            unlinked = target
            pending -= 1
            if node:
                node = link[node]
            elif matched:
                matched -= 1
                edge = at - pending + 1
    return children, first, last


def leaf_tour(tree, size: int, downwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their leaves, and the depth at which each parts from the one before.

    ``downwards`` visits larger symbols first; the end of the text comes first in both orders.
    """
    children, first, last = tree
    suffixes, parted = [], []
    stack, branch = [(0, 0, 0)], 0
    while stack:
        node, above, depth = stack.pop()
        if branch is None:
            branch = above
        below = children[node]
        if below:
            order = sorted(below, reverse=not downwards)
            if downwards and order[0] < 0:
                order.append(order.pop(0))
            stack += [(below[s], depth, depth + last[below[s]] - first[below[s]]) for s in order]
        else:
            suffixes.append(size - depth)
            parted.append(branch)
            branch = None
    return np.array(suffixes), np.array(parted)


class Extensions:
    """How many symbols two suffixes of a text have in common, for arrays of positions."""

    def __init__(self, tour: tuple[np.ndarray, np.ndarray]):
        suffixes, parted = tour
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.lowest = [parted.astype(np.int32)]
        while 2 << (len(self.lowest) - 1) <= len(parted):
            half = 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``a`` and ``b`` must differ pairwise."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        common = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.lowest[k]
            common[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return common


def _lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each position ends: at the next smaller suffix."""
    ranks, ends, waiting = rank.tolist(), [0] * len(rank), []
    for k, r in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > r:
            ends[waiting.pop()] = k
        waiting.append(k)
    return np.array(ends[:-1])


def find_runs(codes: np.ndarray, least_words: int = 2, least_periods: int = 2) -> np.ndarray:
    """Rows (start, length, period) of the runs of a sequence of non-negative numbers, by start and period.

    Every run has at least two periods; ``least_words`` and ``least_periods`` ask for more.
    """
    size = len(codes)
    if size < 2:
        return np.empty((0, 3), np.int64)
    tree = suffix_tree([*codes.tolist(), -1])
    upwards = leaf_tour(tree, size + 1)
    ahead, behind = Extensions(upwards), Extensions(leaf_tour(suffix_tree([*codes[::-1].tolist(), -1]), size + 1))
    other = np.empty(size + 1, np.int64)
    other[leaf_tour(tree, size + 1, downwards=True)[0]] = np.arange(size + 1)
    del tree
    start = np.tile(np.arange(size), 2)
    end = np.concatenate([_lyndon_ends(ahead.rank), _lyndon_ends(other)])
    # Position k of the text is followed, read backwards, by the suffix at size - k of its reversal.
    left, right = behind(size - start, size - end), ahead(start, end)
    runs = np.stack([start - left, end + right - start + left, end - start], axis=1)
    runs = runs[(runs[:, 1] >= max(2, least_periods) * runs[:, 2]) & (runs[:, 1] >= least_words)]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Stretches in which every window of ``WINDOW`` words occurs more than once in the text."""
    if len(words) < LEAST_WORDS:
        return []
    windows = ngram_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), WINDOW)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return []
    repeated = np.zeros(len(windows) + 2, np.int8)
    repeated[order[1:][same] + 1] = repeated[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(repeated)).reshape(-1, 2)
    return [(int(a), int(b) + WINDOW - 1) for a, b in edges if b - a + WINDOW - 1 >= LEAST_WORDS]


def text_runs(words: list[bytes]) -> np.ndarray:
    """Runs of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, as (start, length, period)."""
    found = [np.empty((0, 3), np.int64)]
    for a, b in _repeated_stretches(words):
        numbers: dict[bytes, int] = {}
        codes = np.array([numbers.setdefault(w, len(numbers)) for w in words[a:b]])
        found.append(find_runs(codes, LEAST_WORDS, LEAST_PERIODS) + np.array([a, 0, 0]))
    return np.concatenate(found)


def _search(batches):
    for batch in batches:
        runs, texts = [], []
        for text in batch.column("text").to_pylist():
            words = (text or b"").split()
            found = text_runs(words)
            if len(found):
                kept = np.ones(len(words), bool)
                for start, length, period in found.tolist():
                    kept[start + period : start + length] = False
                words = [words[k] for k in np.flatnonzero(kept)]
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, _RUNS), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed), one row per input row.

    Words are parted by spaces, tabs and line breaks and compared exactly.
    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest
    ``period`` in words of every run with at least six words and four periods,
    by start, then period.  ``collapsed`` is the text with each run cut to its
    first period, words joined by one space.  A NULL text has no words: no runs
    and an empty ``collapsed``.  Other columns are ignored, whatever their
    names; repeated rows give repeated results; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(_search, f"doc_id {kind}, runs {RUN_TYPE}, collapsed binary").withColumn("collapsed", F.col("collapsed").cast("string"))
