"""Packing documents into fixed-length training sequences of a steady mixture.

Each source is a queue of tokens.  Sequences are filled by deficit round-robin:
in every round a queue earns tokens in proportion to its target share, and
gives a quantum of ``QUANTUM`` tokens as soon as it has earned one; what it
earned beyond that is carried on.  A queue gives its k-th quantum at the moment
``(k + 1/2) / weight``, its weight being its target share of all quanta, so the
order can be computed for all quanta at once: a deficit at the end of one window
or partition is simply where the next one goes on.  When a queue has run out, the
others go on in their proportions.  Queues are ordered by input
partition and by place in it; running token counts of the partitions join them,
so tokens never move to find their place.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.storage import stored
from hourtally.llm.tokens import tokenizer

# Tokens a source gives at a time; a sequence holds a whole number of quanta.
QUANTUM = 128
# Quanta ranked in one task.
QUANTA_PER_BIN = 50_000
# Groups of sources whose last tokens are counted off by themselves.
TAIL_GROUPS = 1024
END_ID = 0


def _tokenised(path: str):
    def encode(batches):
        coder, part, sofar = tokenizer(path), TaskContext.get().partitionId(), {}
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            ids = [coder.encode(t or "") + end for t in batch.column("text").to_pylist()]
            counts, starts = [len(x) // 4 for x in ids], []
            for source, n in zip(batch.column("source").to_pylist(), counts, strict=True):
                starts.append(sofar.get(source, 0))
                sofar[source] = starts[-1] + n
            # Vocabularies below 65,536 ids are stored in half the space.
            narrow = [np.frombuffer(x, "<u4") for x in ids]
            narrow = [x.astype("<u2").tobytes() if len(coder.coder._mergeable_ranks) < 65_000 else x.tobytes() for x in narrow]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(narrow, pa.binary())],
                ["doc_id", "source", "part", "part_start", "doc_tokens", "ids"],
            )

    return encode


def _cut(with_ids: bool, sequence_tokens: int):
    """Pieces of each document between the quantum borders of its queue.

    What a queue has left below a quantum is cut at the ends of sequences only;
    ``at`` is then the place among the tokens of all sequences.
    """

    def cut(batches):
        for batch in batches:
            rows = {name: [] for name in ("row", "start", "length", "ids_crc32", "quantum", "at", "ids")}
            queues = [batch.column(c).to_pylist() for c in ("queue_start", "quanta", "tail_at", "doc_tokens", "ids")]
            for row, (first, quanta, tail_at, n, ids) in enumerate(zip(*queues, strict=True)):
                wide = np.frombuffer(ids, "<u4" if len(ids) == 4 * n else "<u2").astype("<u4").tobytes()
                position = first
                while position < first + n:
                    past = position - quanta * QUANTUM
                    at, room = (position % QUANTUM, QUANTUM) if past < 0 else (tail_at + past, sequence_tokens)
                    length = min(room - at % room, first + n - position)
                    piece = wide[4 * (position - first) : 4 * (position - first + length)]
                    for name, value in (("row", row), ("start", position - first), ("length", length), ("ids_crc32", zlib.crc32(piece)), ("quantum", min(position // QUANTUM, quanta)), ("at", at), ("ids", piece if with_ids else None)):
                        rows[name].append(value)
                    position += length
            take = pa.array(rows.pop("row"), pa.int64())
            kept = [batch.column(c).take(take) for c in ("doc_id", "source", "doc_tokens", "quanta", "weight")]
            made = [pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in rows.items()]
            yield pa.RecordBatch.from_arrays([*kept, *made], ["doc_id", "source", "doc_tokens", "quanta", "weight", *rows])

    return cut


def _weighted(sources: DataFrame, full: int, shares: dict[str, float] | None) -> DataFrame:
    """Sources with their ``weight``: the quanta that each would have if all were mixed at their target shares."""
    if not shares:
        return sources.withColumn("weight", F.col("quanta"))
    if min(shares.values()) <= 0:
        raise ValueError("target shares must be above 0")
    targets = sources.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], "source string, target double")
    wanted = sources.join(targets, "source", "left").withColumn("target", F.coalesce("target", F.col("quanta") / F.lit(max(1, full))))
    total = wanted.where("quanta > 0").agg(F.sum("target")).first()[0] or 1.0
    return wanted.withColumn("weight", F.greatest(F.lit(1), F.round(F.col("target") / total * full)).cast("long")).drop("target")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    sequence_tokens: int = 1024,
    with_ids: bool = True,
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """One row per piece: doc_id, source, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids.

    A document is its token ids and a closing id 0, cut into pieces; ``start``
    counts its ids before the piece and ``offset`` those before it in its
    sequence.  ``ids`` holds the ids as little-endian unsigned 32-bit numbers
    (NULL without ``with_ids``) and ``ids_crc32`` their checksum.

    ``shares`` gives sources their target share of the tokens of each sequence,
    relative to each other, which holds while their documents last.  A source
    without one has its own share of all tokens as target, so without ``shares``
    every source is spread evenly over all sequences.  A NULL source is ``""``.
    NULL text is empty, so the document is its closing id.  Repeated rows are packed as often as they occur.
    """
    slots = sequence_tokens // QUANTUM
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    tokens = stored(rows.mapInArrow(_tokenised(tokenizer_path), "doc_id long, source string, part int, part_start long, doc_tokens long, ids binary"), "tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    sources = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("source_tokens")).withColumn("quanta", F.expr(f"source_tokens div {QUANTUM}"))
    sources = stored(sources, "sources")
    full = sources.agg(F.sum("quanta")).first()[0] or 0
    if shares:
        sources = stored(_weighted(sources, full, shares), "weighted-sources")
    else:
        sources = _weighted(sources, full, None)
    # What a source has left below a quantum follows at the end, one source after another.
    left = sources.select("source", F.pmod(F.xxhash64("source"), F.lit(TAIL_GROUPS)).alias("tails"), (F.col("source_tokens") - F.col("quanta") * QUANTUM).alias("left"))
    before = lambda window: F.coalesce(F.sum("left").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = left.groupBy("tails").agg(F.sum("left").alias("left")).select("tails", before(Window.orderBy("tails")).alias("opened"))
    tail_at = full * QUANTUM + F.col("opened") + before(Window.partitionBy("tails").orderBy("source"))
    tails = left.join(groups, "tails").select("source", tail_at.alias("tail_at"))
    # Stored, so that the planner knows whether it is small enough to send to the tokens.
    queues = stored(parts.join(sources, "source").join(tails, "source").select("source", "part", "before", "quanta", "weight", "tail_at"), "queues")
    bins = full // QUANTA_PER_BIN + 1
    queued = tokens.join(queues, ["source", "part"]).select(
        "doc_id", "source", "doc_tokens", "quanta", "weight", "tail_at", (F.col("before") + F.col("part_start")).alias("queue_start"), "ids"
    )
    pieces = queued.mapInArrow(
        _cut(with_ids, sequence_tokens), "doc_id long, source string, doc_tokens long, quanta long, weight long, start long, length long, ids_crc32 long, quantum long, at long, ids binary"
    )
    # Full quanta: the bin of the schedule, and the rank of the quantum within it.
    whole = pieces.where("quantum < quanta").withColumn("bin", F.expr(f"((2 * quantum + 1) * {bins}) div (2 * weight)"))
    last = bins - 1
    if shares:
        last = sources.where("quanta > 0").agg(F.max(F.expr(f"((2 * quanta - 1) * {bins}) div (2 * weight)"))).first()[0] or 0
    first_of_bin = F.expr(f"greatest(0, -((({bins} - 2 * weight * bin)) div (2 * {bins})))")
    exact_first = F.when((2 * first_of_bin + 1) * bins < 2 * F.col("weight") * F.col("bin"), first_of_bin + 1).otherwise(first_of_bin)
    starts = sources.where("quanta > 0").select("quanta", "weight", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("bin"))
    starts = starts.groupBy("bin").agg(F.sum(F.least("quanta", exact_first)).alias("base"))
    moment = Window.partitionBy("bin").orderBy((2 * F.col("quantum") + 1) / F.col("weight"), "source", "quantum")
    ranked = whole.withColumn("inside", F.dense_rank().over(moment) - 1).join(starts, "bin").withColumn("rank", F.col("base") + F.col("inside"))
    names = ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens"]
    filled = ranked.select(*names, F.expr(f"rank div {slots}").alias("sequence_id"), (F.col("rank") % slots * QUANTUM + F.col("at")).alias("offset"), "ids")
    tails = pieces.where("quantum = quanta").select(*names, F.expr(f"at div {sequence_tokens}").alias("sequence_id"), (F.col("at") % sequence_tokens).alias("offset"), "ids")
    return filled.unionByName(tails)
