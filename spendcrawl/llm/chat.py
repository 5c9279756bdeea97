"""Format conversations for training, in windows of a limited size.

A conversation that surely fits the budget is one window. Others are cut between turns, each time
where the next turn would not fit any more; each later window begins with the system turn and
the last turns before it, as far as they fit the history's share. Only what assistants say is
learned, and only once: repeated turns are context outside the loss mask.

A turn is written as ``### role``, a line feed, the text and ``</turn>`` with a line feed.
Both marks are escaped inside texts, so ``read_turns`` gets every turn back as it was.

Defined results: a null role or text is an empty one; turns with the same number are
ordered by role and text; repeated rows are turns of their own; a turn larger than the
budget has a window to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

BUDGET = 2048
HISTORY = 256
SYSTEM, LEARNED = "system", "assistant"

MARK_TOKENS = 12  # for a turn's role and marks
OPEN, CLOSE = "### ", "</turn>\n"
# Replaced in this order when written, and in the opposite order when read.
ESCAPES = (("\\", "\\s"), ("###", "\\h"), ("</turn>", "\\e"), ("\n", "\\n"))


def escape(text: Column, one_line: bool = False) -> Column:
    for plain, written in ESCAPES if one_line else ESCAPES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def turn_size(text: Column) -> Column:
    """At least as many tokens as a tokenizer makes of a turn with this text.

    Tokenizers know most words of the languages they were made for, but may cut rare ones into
    pairs of letters; digits and marks may each be a token, and so may each further byte of
    a character beyond ASCII. Windows hold less than they could, but never more than they may.
    """
    pieces = F.regexp_count(text, F.lit("\\p{L}{1,2}|[^\\s\\p{L}]"))
    return pieces + F.octet_length(text) - F.char_length(text) + MARK_TOKENS


def window_starts(turns: DataFrame, budget: int) -> DataFrame:
    """``conv_id, place`` of the turns that begin a new window, from ``conv_id, place, size, room``.

    The first window holds ``budget``, later ones ``room``. Of each turn only two numbers are gathered.
    """

    def add(state: Column, turn: Column) -> Column:
        fits = turn["size"] <= state["left"]
        left = F.when(fits, state["left"]).otherwise(F.col("room")) - turn["size"]
        starts = F.when(fits, state["starts"]).otherwise(F.concat(state["starts"], F.array(turn["place"])))
        return F.struct(left.alias("left"), starts.alias("starts"))

    sizes = F.struct(F.col("place").cast("long").alias("place"), F.col("size").cast("long").alias("size"))
    empty = F.struct(F.lit(budget).cast("long").alias("left"), F.array().cast("array<bigint>").alias("starts"))
    return (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(sizes)).alias("sizes"), F.max("room").cast("long").alias("room"))
        .select("conv_id", F.explode(F.aggregate("sizes", empty, add)["starts"]).alias("place"))
        .where("place > 1")
    )


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, text, repeats, loss`` from ``conv_id, turn, role, text`` rows.

    ``repeats`` counts the turns at the start of ``text`` that an earlier window holds already;
    ``loss`` has the ``start`` and ``length`` of each text to learn, in code points.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("said"),
    ).withColumn("size", turn_size(F.col("said")))
    in_order = W.partitionBy("conv_id").orderBy("turn", "role", "said").rowsBetween(W.unboundedPreceding, 0)
    first = F.first(F.struct("role", "said", "size"))
    turns = turns.withColumns(
        {
            "place": F.count("*").over(in_order),
            "before": F.sum("size").over(in_order) - F.col("size"),
            "room": F.lit(budget - history) - F.first(F.when(F.col("role") == SYSTEM, F.col("size")).otherwise(0)).over(in_order),
        }
    )
    starts = window_starts(turns, budget).select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"))
    here = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    turns = turns.join(starts, here, "left").withColumn("begins", F.col("_place").isNotNull()).drop("_conv", "_place")
    following = W.partitionBy("conv_id").orderBy("place")
    in_order = following.rowsBetween(W.unboundedPreceding, 0)
    turns = turns.withColumns(
        {"window": F.sum(F.col("begins").cast("int")).over(in_order), "next": F.lead("size", 1, 0).over(following)}
    )
    whole = W.partitionBy("conv_id", "window")
    until = F.max(F.col("before") + F.col("size")).over(whole)
    # A turn larger than the room leaves less to the history before it.
    spare = F.least(F.lit(history), F.col("room") + history - F.max_by("next", "place").over(whole))
    again = (until - F.col("before") <= spare) & ~((F.col("place") == 1) & (F.col("role") == SYSTEM))
    opening = first.over(in_order)

    def copy(window: Column, place: Column, new: bool, role: Column, said: Column) -> Column:
        fields = {"window": window, "place": place, "new": F.lit(new), "role": role, "said": said}
        return F.struct(*[c.alias(k) for k, c in fields.items()])

    turns = turns.withColumns({"again": again, "opening": F.when(F.col("begins"), opening)})
    own = F.col("window"), F.col("place"), F.col("role"), F.col("said")
    copies = F.array(
        copy(own[0], own[1], True, *own[2:]),
        F.when(F.col("again"), copy(own[0] + 1, own[1], False, *own[2:])),
        F.when(
            F.col("opening.role") == SYSTEM,
            copy(own[0], F.lit(0).cast("long"), False, F.col("opening.role"), F.col("opening.said")),
        ),
    )
    copies = turns.select("conv_id", F.explode(F.array_compact(copies)).alias("turn")).select("conv_id", "turn.*")
    head = F.concat(F.lit(OPEN), escape(F.col("role"), one_line=True), F.lit("\n"))
    written = copies.withColumns({"head": head, "body": escape(F.col("said"))})
    written = written.withColumn("written", F.concat("head", "body", F.lit(CLOSE))).drop("said")
    so_far = W.partitionBy("conv_id", "window").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    start = F.sum(F.char_length("written")).over(so_far) - F.char_length(F.lit(CLOSE)) - F.char_length("body")
    learned = F.col("new") & (F.col("role") == LEARNED)
    span = F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length"))
    return (
        written.withColumn("span", span)
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "written"))).alias("parts"),
            F.count_if(~F.col("new")).alias("repeats"),
            F.array_sort(F.collect_list(F.when(learned, F.col("span")))).alias("loss"),
            F.bool_or("new").alias("real"),
        )
        .where("real")  # nothing follows the last window, so its turns are not repeated
        .select("conv_id", "window", F.array_join("parts.written", "").alias("text"), "repeats", "loss")
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    parts = F.split(text, CLOSE)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring(F.substring_index(part, "\n", 1), len(OPEN) + 1, 1 << 30)).alias("role"),
            unescape(F.substring(part, F.instr(part, "\n") + 1, F.lit(1 << 30))).alias("text"),
        ),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed, and
    ``loss_sha256`` all text under the loss mask.
    """
    turns = read_turns(F.col("text"))
    new = F.slice(turns, F.col("repeats").cast("int") + 1, F.size(turns))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    read = windows.select(
        "conv_id",
        "window",
        F.char_length("text").alias("chars"),
        F.size(new).alias("turns"),
        F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(learned, "").alias("learned"),
    )

    def joined(column: str) -> Column:
        return F.array_join(F.array_sort(F.collect_list(F.struct("window", column)))[column], "")

    return (
        read.groupBy("conv_id")
        .agg(
            F.sum("turns").alias("n_turns"),
            joined("said").alias("said"),
            joined("learned").alias("learned"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2("said", 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
