r"""Chat formatting in windows with a token budget.

A turn is written as ``<|turn|>role``, a line break, its text and ``<|end|>``.
Inside roles and texts, ``\``, ``<`` and (in roles) line breaks are written as
``\b``, ``\l`` and ``\n``, so no text can pass for a mark, and reading back gives
every text unchanged.

Prefix sums of the turns' tokens cut a conversation into windows at turn
bounds. Each window repeats the leading system turn and as many of the last turns
before it as the history budget holds. Assistant texts are the training target;
repeated ones are masked, so each is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerograph.llm.tables import word_count

TURN, END = "<|turn|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    """Undo ``escaped``; the backslash comes last, so that it starts no new code."""
    return F.replace(F.replace(F.replace(text, F.lit("\\n"), F.lit("\n")), F.lit("\\l"), F.lit("<")),
                     F.lit("\\b"), F.lit("\\"))


def format_chats(turns: DataFrame, window_tokens: int = 1024, history_tokens: int = 256) -> DataFrame:
    """Format conversations as training windows.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``window`` (from 0), ``text``, ``loss`` (an array of ``start`` and ``end``, code points of
    the targets in ``text``, end exclusive) and ``repeated``, the number of leading turns that
    earlier windows hold already.

    New turns of a window have at most ``window_tokens`` words, unless one turn alone has more
    than half of that: turns are never cut. Turns go by ``turn``, missing numbers first, then by
    role and text. Null roles and texts count as empty. Repeated rows are turns of their own, and
    rows with a null ``conv_id`` form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stride = F.lit(window_tokens / 2)
    placed = (rows.withColumn("tokens", word_count(F.col("text")))
              .withColumn("place", F.row_number().over(in_order))
              .withColumn("upto", F.sum("tokens").over(so_far))
              .withColumn("span", F.greatest(F.ceil(F.col("upto") / stride) - 1, F.lit(0))))
    placed = (placed.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("span")) - 1)
              .withColumn("windows", F.max("window").over(Window.partitionBy("conv_id")) + 1)
              .withColumn("window_end", F.max("upto").over(Window.partitionBy("conv_id", "window"))))

    leads = (F.col("place") == 1) & (F.col("role") == "system")
    recent = F.col("window_end") - F.col("upto") + F.col("tokens") <= history_tokens
    last = F.when(leads, F.col("windows") - 1).when(recent, F.least(F.col("window") + 1, F.col("windows") - 1))
    shown = placed.withColumn("shown", F.explode(F.sequence("window", F.coalesce(last, "window"))))

    head = F.concat(F.lit(TURN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    said = escaped(F.col("text"))
    pieces = shown.select("conv_id", F.col("shown").alias("window"), "place", (F.col("shown") > F.col("window")).alias("again"),
                          (F.col("role") == "assistant").alias("target"), head.alias("head"), said.alias("said"))
    within = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("said") + len(END)
    start = F.coalesce(F.sum(length).over(within), F.lit(0)) + F.length("head")
    pieces = pieces.select("conv_id", "window", "again", F.struct(
        "place", F.concat("head", "said", F.lit(END)).alias("piece"), (F.col("target") & ~F.col("again")).alias("learnt"),
        start.alias("start"), (start + F.length("said")).alias("end")).alias("t"))
    whole = F.array_sort(F.collect_list("t"))
    return (pieces.groupBy("conv_id", "window").agg(whole.alias("t"), F.count(F.when(F.col("again"), 1)).alias("repeated"))
            .select("conv_id", "window", F.array_join("t.piece", "").alias("text"),
                    F.transform(F.filter("t", lambda t: t["learnt"]),
                                lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss"),
                    "repeated"))


def read_chats(windows: DataFrame) -> DataFrame:
    """Read formatted windows back, one row per conversation.

    Returns ``conv_id``, ``turns`` (an array of ``role`` and ``text``, each turn once), ``learnt``
    (the texts under the loss mask, in order) and ``formatted_chars`` of all windows.
    """
    marked = F.slice(F.split("text", r"<\|end\|>", -1), F.col("repeated").cast("int") + 1, F.length("text"))
    parts = F.transform(F.filter(marked, lambda p: p != ""), lambda p: F.struct(
        unescaped(F.regexp_extract(p, r"^<\|turn\|>([^\n]*)\n", 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))
    learnt = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.select("conv_id", F.struct("window", parts.alias("turns"), learnt.alias("learnt")).alias("w"),
                          F.length("text").alias("chars"))
    return (read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learnt").alias("learnt"), "formatted_chars"))


def chat_digests(turns: DataFrame, window_tokens: int = 1024, history_tokens: int = 256) -> DataFrame:
    """Format conversations and sum up what reading them back gives: counts and SHA-256 digests.

    ``turns_sha256`` is taken over role, line break, text and line break of every turn, ``loss_sha256``
    over the learnt texts with nothing between them.
    """
    back = read_chats(format_chats(turns, window_tokens, history_tokens))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.encode(told, "UTF-8"), 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"),
                       F.sha2(F.encode(learnt, "UTF-8"), 256).alias("loss_sha256"), "formatted_chars")
