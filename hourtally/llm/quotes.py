"""Reply-ordered conversations from messages that quote each other.

A line starting with ``>`` marks is a quotation, nested as deep as it has
marks.  Neighbouring lines of one depth form a passage.  Passages, their lines
and their sentences are hashed after normalising case, punctuation and spaces.
A quoted passage is linked to the earlier message of the same conversation
whose own words have the whole passage, else to the one that has most of its
lines or sentences, so quotations in part and answers between quoted lines are
linked too.  A message replies to the message it quotes at the lowest depth.
Following replies back to their start gives the threads of a conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.llm.storage import stored
from hourtally.plans.workspace import checkpoint_root

# A mark with the blanks before it, at the start of a line or after another mark.
MARK = r"(?:(?<![^\n])|\G(?<=>))[ \t]*+>"
# Neighbouring lines with equally many marks.
PASSAGE = r"(?<![^\n])(>*+)[^\n]*+(?:\n\1(?!>)[^\n]*+)*+"
WORDS = r"[\p{L}\p{N}]"
# Turns counted together when a thread's messages are numbered.
TURNS_PER_BLOCK = 1024
# Part of a quotation's letters that a message must have to count as its source.
LEAST_SHARE = 0.5
# Place of the whole passage among its parts.
WHOLE = 0


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _parts(passages: DataFrame) -> DataFrame:
    """(message, conv_id, turn, passage, depth, kind, parts) with hash and letters of each passage as a whole, of its lines and of its sentences."""
    sentences = F.split(F.regexp_replace("body", r"\s+", " "), r"(?<=[.!?…。！？]) ?(?=[^.!?…。！？])")
    texts = F.array(F.array("body"), F.split("body", "\n"), sentences)
    kinds = passages.select("message", "conv_id", "turn", "passage", "depth", F.posexplode(texts).alias("kind", "texts"))
    normal = F.filter(F.transform("texts", _normal), lambda part: part != "")
    parts = F.transform(normal, lambda part: F.struct(F.xxhash64(part).alias("hash"), F.length(part).cast("long").alias("letters")))
    return kinds.select("message", "conv_id", "turn", "passage", "depth", "kind", F.sort_array(parts).alias("parts"))


def _sources(parts: DataFrame) -> DataFrame:
    """(message, passage, source): the earlier turn that each quoted passage comes from, if there is one.

    Equal quotations of a conversation are looked up once.  Of the turns that
    share only a quotation's most common part, none is better than the earliest,
    so a line that every turn has and quotes is not joined with all its turns.
    """
    own = parts.where("depth = 0").select("conv_id", "kind", F.explode("parts.hash").alias("hash"), F.col("turn").alias("source")).distinct()
    own = stored(own, "own-parts")
    hashes = F.array_join(F.col("parts.hash").cast("array<string>"), ",")
    letters = F.aggregate("parts.letters", F.lit(0).cast("long"), lambda total, one: total + one)
    quotes = parts.where("depth > 0").select("message", "passage", "conv_id", "turn", "kind", "parts", letters.alias("all_letters"), F.sha2(hashes, 256).alias("quote"))
    quote = ["conv_id", "kind", "quote"]
    wanted = quotes.groupBy(*quote).agg(F.first("parts").alias("parts")).select(*quote, F.inline("parts")).groupBy(*quote, "hash").agg(F.sum("letters").alias("letters"))
    spread = own.groupBy("conv_id", "kind", "hash").agg(F.count("*").alias("turns"), F.min("source").alias("source"))
    # Each part of a quotation also carries the quotation's most common part, which comes first.
    spread_first = Window.partitionBy(*quote).orderBy(F.desc("turns"), "hash")
    known = wanted.join(spread, ["conv_id", "kind", "hash"]).withColumn("common", F.first(F.struct("hash", "letters")).over(spread_first))
    others = known.where("hash <> common.hash").drop("source").join(own, ["conv_id", "kind", "hash"])
    others = others.groupBy(*quote, "source").agg(F.sum("letters").alias("letters"), F.first("common").alias("common"))
    having = own.select("conv_id", "kind", F.col("hash").alias("common_hash"), "source", F.lit(True).alias("has"))
    both = F.col("letters") + F.when(F.col("has"), F.col("common.letters")).otherwise(0)
    others = others.withColumn("common_hash", F.col("common.hash")).join(having, ["conv_id", "kind", "common_hash", "source"], "left")
    shares = others.select(*quote, "source", both.alias("letters")).union(known.where("hash = common.hash").select(*quote, "source", "letters"))
    # Of turns with equally much of a quotation only the earliest can be its source.
    shares = shares.groupBy(*quote, "letters").agg(F.min("source").alias("source"))
    found = quotes.drop("parts").join(shares, quote).where("source < turn").withColumn("share", F.col("letters") / F.col("all_letters"))
    best = F.max(F.struct((F.col("kind") == WHOLE).alias("whole"), "share", (-F.col("source")).alias("back"), "source"))
    return found.where(F.col("share") >= LEAST_SHARE).groupBy("message", "passage").agg(best.alias("best")).select("message", "passage", "best.source")


def _split(text: Column) -> Column:
    """The passages of a message in order, each line still with its marks."""
    lines = F.regexp_replace(text, r"\r\n?", "\n")
    return F.filter(F.regexp_extract_all(F.regexp_replace(lines, MARK, ">"), F.lit(PASSAGE), F.lit(0)), lambda passage: passage.rlike(WORDS))


def _passages(messages: DataFrame) -> DataFrame:
    """(message, conv_id, turn, passage, depth, body) of every passage that has words."""
    passages = messages.select("message", "conv_id", "turn", F.posexplode(_split(F.col("text"))).alias("passage", "marked"))
    depth = F.length(F.regexp_extract("marked", "^>*+", 0))
    return passages.select("message", "conv_id", "turn", "passage", depth.alias("depth"), F.regexp_replace("marked", r"(?<![^\n])>++[ \t]?", "").alias("body"))


def _threads(replies: DataFrame) -> DataFrame:
    """(conv_id, turn, root, depth) by doubling the distance that is followed back each time.

    Turns that have reached the start of their thread are not followed again.
    """
    state = replies.select("conv_id", "turn", F.coalesce("reply_to", "turn").alias("root"), F.col("reply_to").isNotNull().cast("long").alias("depth"))
    state = state.withColumn("open", F.col("depth") > 0).checkpoint()
    while not state.where("open").isEmpty():
        up = state.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        moved = state.where("open").join(up, ["conv_id", "root"]).select(
            "conv_id", "turn", F.col("further").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("open")
        )
        state = state.where("not open").unionByName(moved).checkpoint()
    return state.drop("open")


def link_quotations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message in reply order: conv_id, thread, position, turn, role, text, reply_to, depth, n_quoted, n_linked.

    ``text`` is the message without quotations.  ``thread`` is the turn that
    starts the thread, ``position`` counts its messages from 0 so that a reply
    follows what it answers, and ``depth`` counts the replies back to the start.
    Rows that repeat all four values are one message; several messages with one
    turn share its place in the thread.  A quotation stays unlinked if no earlier
    turn of the conversation has at least half of it, in whole lines or in whole
    sentences.  Of equally good sources the earliest counts.  NULL text is empty.  Messages
    with a NULL conversation or turn are left out, as they have no place.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).where("conv_id is not null and turn is not null").distinct()
    rows = stored(rows.withColumn("message", F.xxhash64("conv_id", "turn", "role", "text")), "messages")
    parts = stored(_parts(_passages(rows)), "passage-parts")
    quoted = parts.where((F.col("depth") > 0) & (F.col("kind") == WHOLE)).select("message", "passage", "depth").join(_sources(parts), ["message", "passage"], "left")
    linked = F.when(F.col("source").isNotNull(), F.struct((-F.col("depth")).alias("d"), F.col("source")))
    quotes = quoted.groupBy("message").agg(F.max(linked).alias("to"), F.count("*").alias("n_quoted"), F.count(linked).alias("n_linked"))
    # Messages are put in order without their texts, which are added last.
    linked = stored(rows.select("conv_id", "turn", "message").join(quotes, "message", "left").select(
        "conv_id", "turn", "message", F.col("to.source").alias("reply_to"), F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), F.coalesce("n_linked", F.lit(0)).alias("n_linked")
    ), "replies")
    turns = linked.groupBy("conv_id", "turn").agg(F.max("reply_to").alias("reply_to"))
    placed = linked.join(_threads(turns), ["conv_id", "turn"]).withColumn("block", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    before = Window.partitionBy("conv_id", "root").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv_id", "root", "block").agg(F.count("*").alias("n")).withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = Window.partitionBy("conv_id", "root", "block").orderBy("turn", "message")
    ordered = placed.withColumn("place", F.row_number().over(inside) - 1).join(blocks, ["conv_id", "root", "block"])
    own = F.array_join(F.filter(_split(F.col("text")), lambda passage: ~passage.startswith(">")), "\n")
    return ordered.join(rows.select("message", "role", own.alias("text")), "message").select(
        "conv_id", F.col("root").alias("thread"), (F.col("base") + F.col("place")).alias("position"), "turn", "role", "text", "reply_to", "depth", "n_quoted", "n_linked"
    )
