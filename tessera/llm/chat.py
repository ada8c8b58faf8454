"""Chat transcripts as training strings, with typed content parts, attachments and a loss mask.

A turn is written as ``⟦role⟧ content ⟦end⟧`` (without the spaces) and an attachment as ``⟪kind⟫``.
A control opener inside a text gets a backslash after it, which reading removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "⟦", "⟧", "⟦end⟧"
ATTACH, ATTACHED = "⟪", "⟫"
ESCAPE = "\\"
# Tokens that one unit of an attachment expands to: an image patch, a second of audio, a document page.
UNIT_TOKENS = {"image": 1, "audio": 25, "document": 800}


def _replace(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape_text(text: Column) -> Column:
    return _replace(text, [(OPEN, OPEN + ESCAPE), (ATTACH, ATTACH + ESCAPE)])


def unescape_text(text: Column) -> Column:
    return _replace(text, [(OPEN + ESCAPE, OPEN), (ATTACH + ESCAPE, ATTACH)])


def _escape_role(role: Column) -> Column:
    return _replace(role, [("%", "%25"), (OPEN, "%5B"), (CLOSE, "%5D")])


def _unescape_role(role: Column) -> Column:
    return _replace(role, [("%5B", OPEN), ("%5D", CLOSE), ("%25", "%")])


def text_parts(text: Column) -> Column:
    """A plain text as the content parts of a turn."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("uri"), none.cast("long").alias("units"))
    return F.array(part)


def _flatten(part: Column) -> Column:
    """What a part contributes to the string: its escaped text, or a placeholder naming its kind."""
    text = escape_text(F.coalesce(part["text"], F.lit("")))
    return F.when(part["kind"] == "text", text).otherwise(F.concat(F.lit(ATTACH), part["kind"], F.lit(ATTACHED)))


def _expanded(part: Column) -> Column:
    rates = F.create_map(*[F.lit(v) for pair in UNIT_TOKENS.items() for v in pair])
    return (F.coalesce(part["units"], F.lit(0)) * F.coalesce(rates[part["kind"]], F.lit(1))).cast("long")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``turns`` (conv_id, turn, role, parts) as one row per conversation:

    ``formatted``, ``loss_spans`` (start and length in UTF-8 bytes of what the role ``learn_from`` said),
    ``attachments`` (turn, kind, uri, expanded tokens) in the order of their placeholders and
    ``attachment_tokens``.

    ``parts`` is an array of (kind, text, uri, units); kinds other than text become placeholders.
    Null roles, texts and parts count as empty. Turns are ordered by number, then by role and content;
    repeated turns are kept. A conversation has to fit into one row.
    """
    role = F.coalesce("role", F.lit(""))
    body = F.coalesce(F.array_join(F.transform("parts", _flatten), ""), F.lit(""))
    head = F.concat(F.lit(OPEN), _escape_role(role), F.lit(CLOSE))
    attachments = F.transform(
        F.filter("parts", lambda p: p["kind"] != "text"),
        lambda p: F.struct(F.col("turn"), p["kind"].alias("kind"), p["uri"].alias("uri"), _expanded(p).alias("tokens")),
    )
    rows = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        body.alias("body"),
        F.concat(head, body, F.lit(END)).alias("line"),
        F.octet_length(head).alias("skip"),
        F.octet_length(body).alias("size"),
        attachments.alias("attachments"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    end = F.sum(F.octet_length("line").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("start", end - F.octet_length("line"))
    turn = F.struct("start", "line", (F.col("start") + F.col("skip")).alias("from"), "size", "role", "attachments")
    lines = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("lines"))
    learnt = F.filter("lines", lambda t: t["role"] == learn_from)
    found = F.flatten(F.filter(F.transform("lines", lambda t: t["attachments"]), lambda a: a.isNotNull()))
    return lines.select(
        "conv_id",
        F.array_join(F.transform("lines", lambda t: t["line"]), "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct(t["from"].alias("start"), t["size"].alias("length"))).alias("loss_spans"),
        found.alias("attachments"),
        F.aggregate(found, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), placeholders left in the text."""
    pieces = F.split(formatted, f"{OPEN}(?!\\\\)")
    turns = F.filter(pieces, lambda piece, at: at % 2 == 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, CLOSE, 1)
        text = F.substr(piece, F.char_length(role) + 2)
        return F.struct(_unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    return F.transform(turns, turn)


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    data = F.encode(formatted, "UTF-8")
    texts = F.transform(loss_spans, lambda s: F.decode(F.substring(data, s["start"].cast("int") + 1, s["length"]), "UTF-8"))
    return F.array_join(F.transform(texts, unescape_text), "")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Formats text conversations (conv_id, turn, role, text) and reports what reading the strings gives back."""
    parts = turns.select("conv_id", "turn", "role", text_parts(F.coalesce("text", F.lit(""))).alias("parts"))
    read = format_conversations(parts).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], newline, t["text"], newline)), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
