"""Format conversations into training windows that fit a token budget.

Prefix sums of turn tokens cut a conversation at turn boundaries. Every window
after the first starts with the system turn and a limited stretch of earlier
turns; only assistant texts that no earlier window has trained on are under the
loss mask. A window never gathers more than its budget, so a conversation with
very many turns is formatted in bounded pieces.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a
backslash precedes every backslash and the bar of every ``<|``, so no content
can look like a mark and ``unescape`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ordering import WindowSpec, ordered_window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Characters that Unicode normalisation or lower-casing may lengthen, by up to 3 bytes and, for the notes, 8.
GROWING = (r"[\p{M}\x{130}\x{23A}\x{23E}\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}\x{A36}\x{A59}-\x{A5E}\x{B5C}\x{B5D}"
           r"\x{F43}-\x{F69}\x{2ADC}\x{FA6C}-\x{FB4E}]")
NOTES = r"[\x{1D15E}-\x{1D1C0}]"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def most_tokens(text: Column) -> Column:
    """The most tokens a text can have: one for each byte, also after normalisation.

    Every token of a byte-level vocabulary stands for at least one byte, so
    no text, in whatever script, has more.
    """
    size = F.octet_length(text)
    grown = size + F.regexp_count(text, F.lit(GROWING)) * 3 + F.regexp_count(text, F.lit(NOTES)) * 8
    return F.when(size == F.length(text), size).otherwise(grown).cast("long")


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256,
                         tokens=most_tokens) -> DataFrame:
    """Windows of formatted turns: ``conv_id, window, text, loss, repeated``.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``,
    then role and text, and repeated rows are turns of their own. Null roles and
    texts are empty; rows with a null ``conv_id`` form one conversation.
    ``loss`` holds ``(start, length)`` in code points of ``text``, and the first
    ``repeated`` turns of a window were already in an earlier one. A window fits
    ``budget`` tokens, of which repeated turns take up to ``history`` besides the
    system turn. Only a turn too long for that, which gets a window of its own,
    or a system turn of over half of ``budget - history`` exceeds it.
    ``tokens`` gives the tokens of a formatted turn; exact counts that ``turns``
    has in a column fill the windows better than the default, an upper bound.
    An empty table gives no rows. Other columns are ignored.
    """
    room = budget - history
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    role, text = escape(role), escape(text)
    whole = F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))  # never null, as it is joined on
    rows = turns.select("conv_id", key.alias("key"), "turn", role.alias("role"), text.alias("text"), tokens(whole).alias("tokens"))
    order = [F.col(c) for c in ("turn", "role", "text")]
    rows = ordered_window(rows, ["key"], order, order, [WindowSpec("n", "row_number"), WindowSpec("end", "sum_rows", "tokens")])
    rows = rows.withColumn("start", F.col("end") - F.col("tokens"))
    is_system = (F.col("n") == 1) & (F.col("role") == "system")
    systems = rows.where(is_system).select("key", F.struct("text", "tokens").alias("system"))
    rows = rows.join(systems, "key", "left")
    room = F.greatest(room - F.coalesce("system.tokens", F.lit(0)), F.lit(room // 2))
    # Turns starting in the same stretch of `room` tokens share a window; one that runs over its end stays only if all fit.
    rows = rows.withColumn("cell", F.floor(F.col("start") / room)).repartition("key", "cell")
    crowded = F.sum("tokens").over(Window.partitionBy("key", "cell")) > room
    over = F.col("end") > (F.col("cell") + 1) * room
    rows = rows.withColumn("window", F.col("cell") * 2 + (crowded & over).cast("int"))
    # A window repeats the turns that start up to `history` tokens before it: in the same stretch of that length or the one before.
    width = max(history, 1)
    opens = rows.groupBy("key", "window").agg(F.min("start").alias("at")).where("at > 0")
    stretch = F.floor((F.col("at") - 1) / width)
    opens = opens.withColumn("stretch", F.explode(F.array(stretch, stretch - 1))).groupBy("key", "stretch").agg(
        F.collect_list(F.struct("at", "window")).alias("opens"))
    rows = rows.withColumn("stretch", F.floor(F.col("start") / width)).join(opens, ["key", "stretch"], "left")
    later = F.filter("opens", lambda w: (w["at"] > F.col("start")) & (w["at"] <= F.col("start") + history))["window"]
    later = F.when(is_system | F.col("opens").isNull(), F.array().cast("array<bigint>")).otherwise(later)
    placed = rows.select(
        "conv_id", "n", "role", "text", F.col("system.text").alias("system"), F.col("window").alias("own"),
        F.explode(F.concat(F.array("window"), later)).alias("window"))
    turn = F.struct("n", (F.col("window") != F.col("own")).alias("repeated"), "role", "text")
    windows = placed.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"),
                                                      F.first("system").alias("system"))
    system = F.struct(F.lit(0).alias("n"), F.lit(True).alias("repeated"), F.lit("system").alias("role"),
                      F.col("system").alias("text"))
    missing = F.col("system").isNotNull() & (F.col("turns")[0]["n"] > 1)
    windows = windows.withColumn("turns", F.when(missing, F.concat(F.array(system), "turns")).otherwise(F.col("turns")))

    def head(t):
        return F.concat(F.lit(TURN), t["role"], F.lit(TEXT))

    def mask(acc, t):
        start = acc["at"] + F.length(head(t))
        size = F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        trained = (t["role"] == "assistant") & ~t["repeated"]
        return F.struct((start + size + len(END)).alias("at"),
                        F.when(trained, F.concat(acc["loss"], span)).otherwise(acc["loss"]).alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", none, mask, lambda acc: acc["loss"]).alias("loss"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation say, as counts and digests.

    ``turns_sha256`` covers role, newline, text, newline of every turn once;
    ``loss_sha256`` covers all text under the loss mask, unescaped.
    """
    marked = F.filter(F.split("text", r"<\|end\|>", -1), lambda t: t != "")
    fresh = F.slice(marked, F.col("repeated") + 1, F.greatest(F.size(marked), F.lit(1)))

    def turn(t):
        return F.concat(unescape(F.substring_index(F.substring(t, len(TURN) + 1, F.length(t)), TEXT, 1)), F.lit("\n"),
                        unescape(F.substring_index(t, TEXT, -1)), F.lit("\n"))

    trained = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    parts = windows.select("conv_id", F.struct(
        "window", F.array_join(F.transform(fresh, turn), "").alias("turns"),
        F.array_join(trained, "").alias("loss")).alias("part"), F.size(fresh).alias("n"), F.length("text").alias("chars"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"))
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
