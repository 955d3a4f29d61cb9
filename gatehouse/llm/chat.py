"""Chat formatting: typed content parts flattened into one marked-up text, with loss spans and attachments.

A part is text, an image, audio or a document. Text is escaped so that no control string can appear in it and can be
read back exactly; other parts become numbered placeholders, whose references and token counts are listed.
All of it is built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,source:string,width:int,height:int,seconds:double,pages:int>"
#: Signs that begin or end a control string, and the escape sign itself, each with what stands for it in texts.
ESCAPES = [("\\", "\\b"), ("[", "\\s"), ("]", "\\e"), ("<", "\\l")]
#: Opening and closing marks of the roles; any other role is named in its opening mark.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("[ANS] ", "</s>")}
OTHER_CLOSE = " [/TURN]"
PATCH_PIXELS, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 800


def escape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def part_tokens(part: Column) -> Column:
    """Tokens that an attachment takes once its placeholder is expanded; none for text and for unknown sizes."""
    patches = lambda side: F.ceil(part[side] / PATCH_PIXELS)
    size = F.when(part["kind"] == "image", patches("width") * patches("height")).when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND)).when(
        part["kind"] == "document", part["pages"].cast("long") * TOKENS_PER_PAGE)
    return F.coalesce(size, F.lit(0)).cast("long")


def flatten(parts: Column) -> Column:
    """The text of a turn's parts in order: escaped text, and `<kind>` for every attachment; null gives an empty text."""
    visit = lambda p: F.when(F.coalesce(p["kind"], F.lit("text")) == "text", escape(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<"), escape(p["kind"]), F.lit(">")))
    return F.coalesce(F.array_join(F.transform(parts, visit), ""), F.lit(""))


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[F.lit(None).alias(c) for c in ("source", "width", "height", "seconds", "pages")]).cast(PART))


def _mark(role: Column, side: int) -> Column:
    other = F.lit(OTHER_CLOSE) if side else F.concat(F.lit("[TURN "), escape(F.coalesce(role, F.lit(""))), F.lit("] "))
    return reduce(lambda out, r: F.when(role == r, MARKS[r][side]).otherwise(out), MARKS, other)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of rows (conv_id, turn, role, parts): formatted, loss_spans and attachments.

    Turns stand in the order of `turn`, nulls first, ties by role and content; repeated rows are all kept. loss_spans are
    (start, length) in characters from 1 of the assistant's content. attachments list kind, source and tokens in order.
    """
    body = turns.select("conv_id", "turn", "role", "parts", flatten(F.col("parts")).alias("body"))
    marked = body.withColumns({"open": _mark(F.col("role"), 0), "close": _mark(F.col("role"), 1)})
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("open") + F.length("body") + F.length("close")
    start = F.coalesce(F.sum(length).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length("open") + 1
    placed = marked.withColumns({"at": F.row_number().over(before), "start": start})
    attached = F.transform(F.filter("parts", lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"), lambda p: F.struct(p["kind"].alias("kind"), p["source"].alias("source"), part_tokens(p).alias("tokens")))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    turn = F.struct("at", F.concat("open", "body", "close").alias("text"), span.alias("span"), F.coalesce(attached, F.array().cast("array<struct<kind:string,source:string,tokens:bigint>>")).alias("attached"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.text", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), F.flatten("turns.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    closes = {opened[1:-2]: (role, len(closed)) for role, (opened, closed) in MARKS.items()}

    def read(piece: Column) -> Column:
        mark = F.substring_index(piece, "]", 1)
        role = reduce(lambda out, m: F.when(mark == m, closes[m][0]).otherwise(out), closes, unescape(F.substring(mark, F.lit(6), F.length(mark))))
        closed = reduce(lambda out, m: F.when(mark == m, closes[m][1]).otherwise(out), closes, F.lit(len(OTHER_CLOSE)))
        text = F.substring(piece, F.length(mark) + 3, F.length(piece) - F.length(mark) - 2 - closed)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"\[(?!/)"), lambda p: p != ""), read)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations of rows (conv_id, turn, role, text) formatted and read back: sizes and digests of turns and loss text."""
    formatted = format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
