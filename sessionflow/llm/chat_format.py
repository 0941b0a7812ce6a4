"""Chat formatting: training windows of bounded size from multi-turn conversations.

Only built-in column functions are used. Running sums of turn tokens cut a
conversation into cells; turns inside one cell form a window, and a turn that
crosses a cell's border has a window of its own. So a window's new turns never
exceed the room left for them, unless a single turn does, and no turn is split.
Each window starts with the conversation's system turn and repeats the latest
turns before it, as far as the history budget reaches. The loss mask covers the
assistant texts of new turns only, so each counts once.

A turn is written as ``<|turn|>role\\ntext<|end|>``. Where a text holds a
control string of this or other common chat templates, a backslash after its
first character breaks it up; runs of backslashes there grow by one, so that
the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
_AFTER = r"(?=\||/?s>|/?INST\])"
BUDGET, HISTORY = 1024, 256
#: Tokens that the marks around a turn count for.
FRAME = 4
_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_AFTER}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_AFTER}", "$1$2")


def _role(role: Column) -> Column:
    """A role as one escaped line."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_back(role: Column) -> Column:
    parts = F.split(unescaped(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window, n_repeated, formatted and loss_spans.

    ``conversations`` has conv_id, turn, role and text; other columns are left
    out. Turns are in order of ``turn``, nulls first, then of role and text;
    repeated rows are turns of their own. Null texts and roles count as empty.
    ``n_repeated`` turns at the start of a window have been in an earlier one
    or are the system turn of a later one. ``loss_spans`` holds (start, length)
    in code points of ``formatted``.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("tokens", F.regexp_count("text", F.lit(_TOKEN)).cast("long") + FRAME)
             .withColumn("at", F.row_number().over(order))
             .withColumn("end", F.sum("tokens").over(order.rowsBetween(W.unboundedPreceding, 0)))
             .withColumn("start", F.col("end") - F.col("tokens"))
             .withColumn("system", F.first(F.when(F.col("role") == "system", F.struct("at", "tokens", "role", "text")),
                                           ignorenulls=True).over(W.partitionBy("conv_id").orderBy("at").rowsBetween(
                                               W.unboundedPreceding, W.unboundedFollowing))))
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    first, last = F.floor(F.col("start") / room), F.floor((F.col("end") - 1) / room)
    turns = turns.withColumn("window", F.when(first == last, 2 * first).otherwise(2 * first + 1))
    before = W.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    body = F.struct("at", "role", "text")
    turns = turns.withColumn("recent", F.collect_list(body).over(before))
    windows = turns.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(body)).alias("fresh"), F.min(F.struct("at", "recent")).alias("lead"),
        F.first("system").alias("system"))
    shown = F.when(F.col("system").isNotNull() & (F.col("system.at") < F.col("lead.at")), F.array(
        F.struct("system.at", "system.role", "system.text"))).otherwise(F.array().cast(
            "array<struct<at:int,role:string,text:string>>"))
    recent = F.filter("lead.recent", lambda t: F.coalesce(t["at"] != F.col("system.at"), F.lit(True)))
    windows = windows.withColumn("repeated", F.concat(shown, F.array_sort(recent)))
    windows = windows.select("conv_id", "window", F.size("repeated").alias("n_repeated"), F.transform(
        F.concat("repeated", "fresh"), lambda t: F.struct(
            F.concat(F.lit(TURN), _role(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("text"),
            (t["role"] == "assistant").alias("learned"))).alias("parts"))
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("spans"))

    def masked(state: Column, part: Column) -> Column:
        text_at = state["at"] + F.length(part["head"])
        span = F.array(F.struct(text_at.alias("start"), F.length(part["text"]).alias("length")))
        return F.struct((state["n"] + 1).alias("n"), (text_at + F.length(part["text"]) + len(END)).alias("at"),
                        F.when(part["learned"] & (state["n"] >= F.col("n_repeated")), F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return windows.select("conv_id", "window", "n_repeated", text.alias("formatted"),
                          F.aggregate("parts", begin, masked, lambda state: state["spans"]).alias("loss_spans"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Add to windows the turns that are new in them, as (role, text), and the texts under the loss mask."""
    pieces = F.split("formatted", r"<\|turn\|>")
    pieces = F.slice(pieces, F.col("n_repeated") + 2, F.size(pieces))

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        return F.struct(_role_back(F.substring(piece, F.lit(1), line - 1)).alias("role"),
                        unescaped(F.substring(piece, line + 1, F.length(piece) - line - len(END))).alias("text"))

    return windows.withColumn("turns", F.transform(pieces, turn)).withColumn("learned", F.transform(
        "loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, from its formatted windows: turns, learned text and sizes, with digests of both texts."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    windows = read_turns(chat_windows(conversations)).select(
        "conv_id", F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("read"),
        F.size("turns").alias("n"), F.length("formatted").cast("long").alias("chars"))
    joined = windows.groupBy("conv_id").agg(F.sum("n").cast("long").alias("n_turns"), F.array_sort(
        F.collect_list("read")).alias("read"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join("read.learned", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("read.said", ""), 256).alias("turns_sha256"),
                         F.length(learned).cast("long").alias("loss_chars"),
                         F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
