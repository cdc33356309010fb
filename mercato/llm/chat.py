"""Format conversations into training windows of a bounded number of tokens.

A window holds whole turns.  Prefix sums of the turns' tokens choose the spans: a new span
starts where the next turn would exceed the budget.  Each later window repeats the system
turn and as many of the preceding turns as the history budget allows; what is repeated is
not trained on again, so every assistant text is under the loss mask exactly once.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.  Control strings
inside a text get a backslash after their bracket (one more if they have some already), so
they can't be mistaken for the template and come back unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(/?s>|/?INST\]|/?SYS>)"
BUDGET = 2048
HISTORY = 512
#: Turns whose windows are planned together; longer conversations are cut there.
TURNS_PER_PART = 512


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", r"$1$2$3")


def approximate_tokens(text: Column) -> Column:
    """Words count a token for every four letters begun, other visible characters one each."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _span_starts(turns: Column, budget: Column) -> Column:
    """Positions (from 1) where a span starts; ``before`` is the prefix sum of tokens ahead of a turn."""
    def step(state: Column, turn: Column) -> Column:
        full = (turn["before"] + turn["tokens"] - state["from"] > budget) & (turn["place"] > F.element_at(state["starts"], -1))
        return F.when(
            full, F.struct(turn["before"].alias("from"), F.concat(state["starts"], F.array(turn["place"])).alias("starts"))
        ).otherwise(state)

    first = F.struct(F.element_at(turns, 1)["before"].alias("from"), F.array(F.lit(1)).alias("starts"))
    return F.aggregate(turns, first, step, lambda s: s["starts"])


def _loss_spans(turns: Column, offset: Column) -> Column:
    """Code-point spans of assistant texts, the first turn beginning at ``offset``."""
    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.char_length(turn["shown"])
        inner = F.struct((state["at"] + turn["lead"]).cast("int").alias("start"), (end - 4).cast("int").alias("end"))
        return F.struct(end.alias("at"), F.when(turn["target"], F.concat(state["spans"], F.array(inner))).otherwise(state["spans"]).alias("spans"))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(offset.alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def format_windows(
    conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, count_tokens: Callable[[Column], Column] = approximate_tokens
) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, first_turn (place in the conversation of the first turn that is new in
    the window), text, new_from (where repeated text ends), loss (spans to train on) and
    tokens.  All positions are code points.  A window exceeds the budget only where a single
    turn does.  Turns with the same number are ordered by role and text; a null number comes
    first.  A null role or text counts as empty, rows with a null conv_id form one
    conversation, and other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<s>"), escape(role), F.lit("\n"))
    shown = F.concat(head, escape(text), F.lit("</s>"))
    turns = (
        conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("shown", shown)
        .withColumn("tokens", count_tokens(F.col("shown")).cast("long"))
        .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .withColumn("part", F.floor((F.col("place") - 1) / TURNS_PER_PART))
        .withColumn("opens", (F.col("place") - 1) % TURNS_PER_PART == 0)
        .withColumn("system", F.when(F.col("opens"), F.first(F.when(F.col("role") == "system", F.struct("shown", "tokens"))).over(order)))
    )
    parts = turns.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct(
            ((F.col("place") - 1) % TURNS_PER_PART + 1).cast("int").alias("place"), "shown", "tokens", "before",
            F.char_length(head).alias("lead"), (F.col("role") == "assistant").alias("target"),
        ))).alias("turns"),
        F.max("system").alias("system"),
    )
    # A part also gets the end of the one before, as its first window repeats history like any other.
    ahead = F.transform(F.lag("turns").over(Window.partitionBy("conv_id").orderBy("part")), lambda t: t.withField("place", t["place"] - TURNS_PER_PART))
    recent = F.filter(ahead, lambda t: F.col("turns")[0]["before"] - t["before"] <= history)
    parts = parts.withColumn("earlier", F.coalesce(recent, F.array().cast(parts.schema["turns"].dataType)))
    system_tokens = F.coalesce(F.col("system.tokens"), F.lit(0))
    starts = parts.withColumn("starts", _span_starts(F.col("turns"), F.lit(budget - history) - system_tokens))

    def window(start: Column, k: Column) -> Column:
        stop = F.coalesce(F.try_element_at("starts", (k + 2).cast("int")), F.size("turns") + 1)
        opening = F.element_at("turns", start)["before"]
        # The system turn leads every window, so the history doesn't repeat it.
        least = F.when(F.col("system").isNotNull(), 2).otherwise(1) - F.col("part") * TURNS_PER_PART
        again = F.filter(F.concat("earlier", "turns"), lambda t: (t["place"] < start) & (t["place"] >= least) & (opening - t["before"] <= history))
        return F.struct(
            start.alias("start"), again.alias("again"), F.slice("turns", start, stop - start).alias("new"),
            F.when((F.col("part") > 0) | (start > 1), F.col("system")).alias("system"),
        )

    windows = starts.select("conv_id", "part", F.explode(F.transform("starts", window)).alias("w")).select("conv_id", "part", "w.*")
    repeated = F.concat(F.coalesce("system.shown", F.lit("")), F.array_join("again.shown", ""))
    return windows.withColumn("repeated", repeated).select(
        "conv_id",
        (F.col("part") * TURNS_PER_PART + F.col("start")).cast("long").alias("first_turn"),
        F.concat("repeated", F.array_join("new.shown", "")).alias("text"),
        F.char_length("repeated").alias("new_from"),
        _loss_spans(F.col("new"), F.char_length("repeated")).alias("loss"),
        (F.coalesce("system.tokens", F.lit(0)) + _total(F.col("again.tokens")) + _total(F.col("new.tokens"))).alias("tokens"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Recover conversations from their windows' text alone.

    Returns per window its new turns (role, line break and text, unescaped) and the texts
    under the loss mask.
    """
    new = F.substring(F.col("text"), F.col("new_from") + 1, F.char_length("text"))
    shown = F.split(new, "</s>", -1)
    turns = F.transform(F.slice(shown, 1, F.size(shown) - 1), lambda t: unescape(F.substring(t, 4, F.char_length(t))))
    trained = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "first_turn", turns.alias("turns"), trained.alias("trained"), F.char_length("text").alias("formatted_chars"))


def summarise(windows: DataFrame) -> DataFrame:
    """Digest of each conversation as read back from its windows, to compare with the source."""
    read = read_windows(windows).select(
        "conv_id", "formatted_chars", F.size("turns").alias("n"),
        F.struct("first_turn", F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), "").alias("turns"),
                 F.array_join("trained", "").alias("trained")).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"), F.sum("formatted_chars").cast("long").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w")
    )
    trained = F.array_join("w.trained", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars",
    )
