"""Format conversations for training, with a loss mask, so that they can be read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks around the text of each role. Any other role is named in front of its text.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("<role>", "<text>", "</role>")
#: First character, backslashes, rest: every mark, with any number of backslashes put in it.
CONTROL = r"(<|\[)(\\*)(</?SYS>>|/?INST\]|/?s>|/?role>|text>)"
ESCAPED = r"(<|\[)\\(\\*)(</?SYS>>|/?INST\]|/?s>|/?role>|text>)"
#: One turn of rendered text; a turn ends at the first closing mark of its kind.
TURN = r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|<role>.*?<text>.*?</role>"


def escape(text) -> F.Column:
    """Put one more backslash into everything that reads as a mark."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text) -> F.Column:
    """Take one backslash out of every escaped mark."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _render(turn, guard) -> F.Column:
    role, text = turn["role"], guard(turn["text"])
    other = F.concat(F.lit(OTHER[0]), guard(role), F.lit(OTHER[1]), text, F.lit(OTHER[2]))
    for name, (start, end) in MARKS.items():
        other = F.when(role == name, F.concat(F.lit(start), text, F.lit(end))).otherwise(other)
    return other


def _raw_parts(turn) -> F.Column:
    """Role and still escaped text of one rendered turn."""
    inner = F.substring(turn, F.lit(len(OTHER[0]) + 1), F.length(turn) - len(OTHER[0]) - len(OTHER[2]))
    role = F.substring_index(inner, OTHER[1], 1)
    text = F.substring(inner, F.length(role) + len(OTHER[1]) + 1, F.length(inner))
    out = F.struct(unescape(role).alias("role"), text.alias("text"))
    for name, (start, end) in MARKS.items():
        text = F.substring(turn, F.lit(len(start) + 1), F.length(turn) - len(start) - len(end))
        out = F.when(turn.startswith(start), F.struct(F.lit(name).alias("role"), text.alias("text"))).otherwise(out)
    return out


def parse_turns(formatted) -> F.Column:
    """The turns of rendered text: array of (role, text), marks in texts restored."""
    parts = F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), _raw_parts)
    return F.transform(parts, lambda p: F.struct(p["role"].alias("role"), unescape(p["text"]).alias("text")))


def _loss_spans(turns) -> F.Column:
    """(start, length) in code points, from 1, of every assistant text in the rendered turns."""
    start, end = MARKS["assistant"]

    def step(acc, turn):
        own = F.struct((acc["at"] + len(start)).alias("start"), (F.length(turn) - len(start) - len(end)).alias("length"))
        spans = F.when(turn.startswith(start), F.concat(acc["spans"], F.array(own))).otherwise(acc["spans"])
        return F.struct((acc["at"] + F.length(turn)).alias("at"), spans.alias("spans"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,length:int>>")
    return F.aggregate(turns, F.struct(F.lit(1).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation: conv_id, n_turns, formatted, loss_spans, escaped.

    ``turns`` has (conv_id, turn, role, text). Turns are rendered in order between the marks of
    their role and read back by ``parse_turns``. Where that does not give the same turns, since a
    text holds marks itself, the texts are escaped, which always does. ``loss_spans`` marks the
    assistant texts: (start, length) in code points, counted from 1. A null role or text counts
    as empty; repeated rows stay repeated turns, ties of ``turn`` go by role and text; a null
    conv_id is a conversation; an empty table gives no rows. A conversation is one output row,
    so it must fit in memory.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    convs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    convs = convs.select("conv_id", source.alias("turns"))
    plain = F.transform("turns", lambda t: _render(t, lambda x: x))
    same = parse_turns(F.array_join("plain", "")) == F.col("turns")
    convs = convs.withColumn("plain", plain).withColumn("escaped", ~same)
    rendered = F.when(F.col("escaped"), F.transform("turns", lambda t: _render(t, escape))).otherwise(F.col("plain"))
    convs = convs.withColumn("rendered", rendered)
    return convs.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("rendered", "").alias("formatted"),
        _loss_spans(F.col("rendered")).alias("loss_spans"), "escaped",
    )


def masked_texts(formatted, loss_spans) -> F.Column:
    """The texts under the loss mask, marks restored."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"])))


def format_digest(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations give when read back, to compare runs and copies."""
    turns = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), "")
    read = formatted.withColumns({"read": parse_turns(F.col("formatted")), "loss": loss})
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped",
    )
