"""Near-duplicate documents by MinHash, banding, verification and components.

Each document is reduced to its set of distinct word shingles.  Documents with
the same set form one class, represented by its smallest id.  Representatives
get many universal hash minima; runs of equal minima (bands) put them into
common groups.

A group is settled by comparing full sets with one pivot, its most central
member: the one whose bands are the most common, which among edited copies of
one text is the least edited.  Members linked to the pivot are in one component.
Two linked texts of which one is not linked to the pivot must share shingles
that the pivot lacks, as what that one shares with the pivot is not enough.  So the members
regroup by such shingles and the smaller groups are settled the same way.  A
group of thousands of loosely similar texts thus costs a few comparisons per
text, not one per pair, and no link is lost.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import connected_components
from hourtally.llm.storage import stored
from hourtally.llm.words import ASCII_LOWER, forget_words, mix, shingle_set

# Minima per band, and the largest chance that a pair exactly at the threshold shares no band.
BAND_ROWS = 6
MISS_CHANCE = 1e-7
# Shingles hashed at once; their products stay in the processor's cache.
HASH_BLOCK = 32_768
# Texts whose sets a task holds at once.
SKETCHED_TEXTS = 1000
# Counters, shared by hash, that tell rare shingles from common ones.
RARITY_COUNTERS = 1 << 21
COUNTERS_PER_BLOCK = 1 << 14
# Bits, shared by hash, that tell tasks which texts may be needed for comparisons:
# so many for each needed text, up to a table of 32 MB.
BITS_PER_MEMBER = 8
MOST_MEMBER_BITS = 1 << 28
BITS_PER_BLOCK = 1 << 17
# A group with at most so many undecided pairs per member has them compared at once.
PAIRS_PER_MEMBER = 16
# Size of the smallest set in the group, for pairs whose documents need not regroup.
NO_REGROUPING = "cast(null as long) as least"


def band_count(threshold: float) -> int:
    """Bands that find a pair at ``threshold`` but for ``MISS_CHANCE``."""
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-(threshold**BAND_ROWS)))


def _minima(sets: list[np.ndarray], factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Row per set, column per universal hash function: the upper half of its minimum."""
    out = np.empty((len(sets), len(factors)), np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= HASH_BLOCK):
            size += len(sets[last])
            last += 1
        block = np.concatenate(sets[first:last]) >> np.uint64(32)
        starts = np.cumsum([0] + [len(s) for s in sets[first : last - 1]])
        for k in range(len(factors)):
            lowest = np.minimum.reduceat(block * factors[k] + offsets[k], starts)
            out[first:last, k] = lowest >> np.uint64(32)
        first = last
    return out


def _sketcher(shingle_words: int, bands: int):
    draw = np.random.default_rng(20240229)
    count = bands * BAND_ROWS
    factors = draw.integers(1, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = draw.integers(0, 2**63, count, np.uint64)

    def sketch(batches):
        for batch in (b.slice(k, SKETCHED_TEXTS) for b in batches for k in range(0, b.num_rows, SKETCHED_TEXTS)):
            sets = [shingle_set(t, shingle_words) for t in batch.column(1).to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(sets), count), np.uint32)
            if len(full):
                minima[full] = _minima([sets[i] for i in full], factors, offsets)
            keys = np.zeros((len(sets), bands), np.uint64)
            for r in range(BAND_ROWS):
                keys = mix(keys + minima[:, r::BAND_ROWS] + np.arange(1, bands + 1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_digest", "bands"],
            )
        forget_words()

    return sketch


def _member_slots(ids: pa.Array, bits: int) -> np.ndarray:
    return (mix(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) % np.uint64(bits)).astype(np.int64)


def _packed_bits(table: pa.Table) -> pa.Table:
    bits = np.zeros(BITS_PER_BLOCK, bool)
    bits[table["slot"].to_numpy() % BITS_PER_BLOCK] = True
    return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _texts_of(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """The texts with a needed ``doc_id``, of which most others are left out before the shuffle.

    The tasks hold a bit table of bounded size; texts that only share a bit with a
    needed one are removed by the join that follows.
    """
    wanted = max(BITS_PER_BLOCK, BITS_PER_MEMBER * needed.count())
    size = min(MOST_MEMBER_BITS, 1 << (wanted - 1).bit_length())

    def slots(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_member_slots(batch.column("doc_id"), size), pa.int32())], ["slot"])

    blocks = needed.mapInArrow(slots, "slot int").distinct().withColumn("block", F.expr(f"slot div {BITS_PER_BLOCK}").cast("int"))
    table = np.zeros((size // BITS_PER_BLOCK, BITS_PER_BLOCK // 8), np.uint8)
    for row in blocks.groupBy("block").applyInArrow(_packed_bits, "block int, bits binary").collect():
        table[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(table.ravel())

    def possible(batches):
        for batch in batches:
            slots = _member_slots(batch.column("doc_id"), size)
            yield batch.filter(pa.array((shared.value[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)))

    found = texts.where("doc_id is not null").mapInArrow(possible, "doc_id long, text binary")
    return found.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _packed_words(batches):
    """Texts as compressed words: much smaller than their sets of shingles, which follow from them."""
    packer = zstandard.ZstdCompressor()
    for batch in (b.slice(k, SKETCHED_TEXTS) for b in batches for k in range(0, b.num_rows, SKETCHED_TEXTS)):
        packed = [packer.compress(b" ".join((t or b"").translate(ASCII_LOWER).split())) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "words"])


def _count_shingles(shingle_words: int):
    def count(batches):
        unpack, counts = zstandard.ZstdDecompressor().decompress, np.zeros(RARITY_COUNTERS, np.int64)
        for batch in batches:
            for words in batch.column("words").to_pylist():
                # A set holds a shingle once, but two shingles can share a counter.
                np.add.at(counts, shingle_set(unpack(words), shingle_words) % np.uint64(RARITY_COUNTERS), 1)
        forget_words()
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    return count


def _packed(table: pa.Table) -> pa.Table:
    """All counters of one block as 32-bit numbers."""
    counters = np.zeros(COUNTERS_PER_BLOCK, np.int32)
    counters[table["slot"].to_numpy() % COUNTERS_PER_BLOCK] = np.minimum(table["n"].to_numpy(), 2**31 - 1)
    return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int32()), "counters": pa.array([counters.tobytes()], pa.binary())})


def _rarity(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """In how many texts the shingles of each hash slot occur, summed over the slot: a table of fixed size."""
    counts = texts.mapInArrow(_count_shingles(shingle_words), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    blocks = counts.withColumn("block", F.expr(f"slot div {COUNTERS_PER_BLOCK}").cast("int")).groupBy("block").applyInArrow(_packed, "block int, counters binary")
    table = np.zeros((RARITY_COUNTERS // COUNTERS_PER_BLOCK, COUNTERS_PER_BLOCK), np.int32)
    for row in blocks.collect():
        table[row["block"]] = np.frombuffer(row["counters"], np.int32)
    return table.ravel()


def _compare(shingle_words: int, percent: int, rarity):
    """Whether each (pivot, doc) is a link, and the shingles by which the doc regroups.

    ``least`` is the size of the smallest set in the group, or NULL if the doc need not regroup.
    A link to any other member needs a known number of shared shingles outside
    the pivot's set.  With these in one common order, rare ones first, the first
    ``extra - number + 1`` are enough for two linked documents to meet.  Of those,
    shingles that no other text has lead nowhere and are left out.
    """

    def check(batches):
        unpack, pivot, p = zstandard.ZstdDecompressor().decompress, None, None
        for batch in batches:
            linked, keys = [], []
            columns = (batch.column(c).to_pylist() for c in ("pivot", "doc_words", "least"))
            for k, (pivot_id, words, least) in enumerate(zip(*columns, strict=True)):
                if pivot_id != pivot:
                    pivot, p = pivot_id, shingle_set(unpack(batch.column("pivot_words")[k].as_py()), shingle_words)
                x = shingle_set(unpack(words), shingle_words)
                extra = np.setdiff1d(x, p, assume_unique=True)
                shared = len(x) - len(extra)
                linked.append(shared >= -(-percent * (len(p) + len(x)) // (100 + percent)))
                if least is None:
                    keys.append(None)
                    continue
                smallest = max(least, -(-percent * len(x) // 100))
                needed = -(-percent * (smallest + len(x)) // (100 + percent))
                texts_with = rarity.value[extra % np.uint64(RARITY_COUNTERS)]
                first = np.lexsort((extra, texts_with))[: len(extra) - max(1, needed - shared) + 1]
                keys.append(extra[first[texts_with[first] > 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("pivot"), batch.column("doc_id"), pa.array(linked, pa.bool_()), pa.array(keys, pa.list_(pa.int64()))],
                ["pivot", "doc_id", "linked", "keys"],
            )
        forget_words()

    return check


def _checked(pairs: DataFrame, texts: DataFrame, compare) -> DataFrame:
    """Each (pivot, doc_id) of ``pairs`` with ``linked`` and, where ``least`` is known, the ``keys`` by which the document regroups."""
    pivots = texts.select(F.col("doc_id").alias("pivot"), F.col("words").alias("pivot_words"))
    # The pivots come last, so that the pairs of one pivot mostly follow each other.
    compared = pairs.groupBy("pivot", "doc_id").agg(F.min("least").alias("least")).join(texts.withColumnRenamed("words", "doc_words"), "doc_id").join(pivots, "pivot")
    return stored(compared.mapInArrow(compare, "pivot long, doc_id long, linked boolean, keys array<long>"), "compared")


def _open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs within a group that are in different components and near enough in size."""
    x, y = members.alias("x"), members.alias("y")
    return x.join(
        y,
        F.expr("x.grp = y.grp and x.key = y.key and x.part < y.part")
        & (F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent),
    ).select(F.col("x.doc_id").alias("pivot"), F.col("y.doc_id").alias("doc_id"), F.expr(NO_REGROUPING))


def _joined(parts: DataFrame | None, checked: DataFrame) -> DataFrame:
    """Components so far, joined by the links among newly checked pairs."""
    links = checked.where("linked").select("pivot", "doc_id")
    if parts is not None:
        links = links.union(parts.select("node", "component"))
    return stored(connected_components(links, "pivot", "doc_id"), "parts")


def _weighed(members: DataFrame) -> DataFrame:
    """``members`` with the ``weight`` of each document: the members of all its groups, counted together."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    weights = members.join(sizes, "key").groupBy("doc_id").agg(F.sum("n").alias("weight"))
    return members.join(weights, "doc_id")


def _central(members: DataFrame) -> DataFrame:
    """(grp, key, pivot): the heaviest member of each group, of equal ones that with the smallest id."""
    heaviest = F.max(F.struct("weight", (-F.col("doc_id")).alias("back"), "doc_id"))
    return members.groupBy("grp", "key").agg(heaviest.alias("p")).select("grp", "key", F.col("p.doc_id").alias("pivot"))


def _first_pairs(members: DataFrame) -> DataFrame:
    """(pivot, doc_id) for each document: the most central member of the groups that it shares most bands with."""
    pivots = _central(members)
    shared = members.join(pivots, ["grp", "key"]).where("pivot <> doc_id").groupBy("doc_id", "pivot").agg(F.count("*").alias("n"))
    return shared.groupBy("doc_id").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot")).select("pivot", "doc_id", F.expr(NO_REGROUPING))


def _unsettled(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of groups that still hold more than one component, with the number of such pairs.

    Each row of ``members`` has its ``keys`` in the group; they are only set apart once its component is known.
    """
    known = members.join(parts, F.col("doc_id") == F.col("node"), "left")
    known = stored(known.select("grp", F.explode("keys").alias("key"), "doc_id", "n_shingles", "weight", F.coalesce("component", "doc_id").alias("part")), "groups")
    sizes = known.groupBy("grp", "key", "part").agg(F.count("*").alias("n")).groupBy("grp", "key").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same")
    )
    sizes = sizes.selectExpr("grp", "key", "n", "(n * n - same) div 2 as open_pairs").where("open_pairs > 0")
    return stored(known.join(sizes, ["grp", "key"]), "open-groups")


def _components(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, component) of every document that is linked to another one.

    ``members`` has ``grp``, ``key``, ``doc_id``, ``n_shingles`` and ``weight``; members of
    one ``grp`` with the same ``key`` belong together, two or more for each.
    One comparison for each document comes first and joins many copies; groups
    that then lie in one component need no more.
    """
    needed = members.select("doc_id").distinct()
    words = stored(_texts_of(texts, needed).mapInArrow(_packed_words, "doc_id long, words binary"), "words")
    compare = _compare(shingle_words, percent, texts.sparkSession.sparkContext.broadcast(_rarity(words, shingle_words)))
    parts = _joined(None, _checked(_first_pairs(members), words, compare))
    members = members.withColumn("keys", F.array("key"))
    while True:
        # Only pairs in different components can still matter.
        open_members = _unsettled(members, parts)
        few = F.col("open_pairs") <= PAIRS_PER_MEMBER * F.col("n")
        kinds = {r["few"] for r in open_members.select(few.alias("few")).distinct().collect()}
        if not kinds:
            return parts
        easy = _open_pairs(open_members.where(few), percent)
        if kinds == {True}:
            return _joined(parts, _checked(easy, words, compare))
        hard = open_members.where(~few)
        # Keys of one group that lead to the same pivot are settled together.
        stars = hard.join(_central(hard), ["grp", "key"]).where("doc_id <> pivot")
        stars = stored(stars.select(F.xxhash64("grp", "pivot").alias("grp"), "pivot", "doc_id", "n_shingles", "weight").distinct(), "stars")
        least = stars.groupBy("pivot").agg(F.min("n_shingles").alias("least"))
        checked = _checked(stars.join(least, "pivot").select("pivot", "doc_id", "least").union(easy), words, compare)
        parts = _joined(parts, checked)
        # A group whose members are all in one component needs no more comparisons.
        part = F.coalesce("component", "doc_id")
        still_open = stars.join(parts, F.col("doc_id") == F.col("node"), "left").groupBy("grp").agg(F.min(part).alias("a"), F.max(part).alias("z")).where("a < z")
        members = stars.join(still_open, "grp", "left_semi").join(checked, ["pivot", "doc_id"]).select("grp", "keys", "doc_id", "n_shingles", "weight")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their sets of distinct ``shingle_words``-word shingles.  ``component_id`` is
    the smallest id reachable over links and ``kept`` marks that document.
    Texts that are NULL or hold no words are linked with nothing and are kept.
    Documents with fewer words than a shingle have their whole word sequence as
    one shingle.  Rows with a NULL id are returned unlinked and kept.  Other
    columns are ignored, whatever their names; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sketcher = _sketcher(shingle_words, band_count(percent / 100))
    sketches = stored(texts.mapInArrow(sketcher, "doc_id long, n_shingles long, set_digest binary, bands array<long>"), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("set_digest").agg(F.min("doc_id").alias("class_id")), "classes")
    chosen = usable.join(classes.select("set_digest", F.col("class_id").alias("doc_id")), ["set_digest", "doc_id"], "left_semi")
    entries = chosen.select(F.explode("bands").alias("key"), "doc_id")
    common = entries.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    members = entries.join(common, "key", "left_semi").join(chosen.select("doc_id", "n_shingles").distinct(), "doc_id")
    members = stored(_weighed(members.select(F.lit(0).cast("long").alias("grp"), "key", "doc_id", "n_shingles")), "members")
    parts = _components(texts, members, shingle_words, percent)
    found = classes.join(parts, F.col("class_id") == F.col("node"), "left").select(
        "set_digest", F.coalesce("component", "class_id").alias("found")
    )
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("found")), F.col("doc_id"))
    return sketches.join(found, "set_digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that :func:`near_duplicates` keeps, with all their columns."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, percent)
    dropped = found.where("not kept").select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, docs[id_col] == F.col("_dropped_id"), "left_anti")
