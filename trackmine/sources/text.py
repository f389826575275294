"""Parse raw text trajectory files, held as one row per physical line.

Each recording is one file. Line 0 is its header; fields are split on runs of white space or
on single commas, so a comma followed by a blank yields an empty field. Header names are
matched to the 18 source columns ignoring case, so files may order their columns freely, use
lower-case names or carry extra columns. A data line with more fields than its header is
dropped; a shorter one is padded with nulls. Values that are not finite decimal numbers
become null; integer columns truncate toward zero.

The header of each file is reduced to one row of column positions and joined to the file's
lines on ``recording_id``. That table has one small row per file; adaptive execution
broadcasts it when its measured size allows and otherwise splits skewed files across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmine.functions.numeric import parse_decimal, truncate_to_long
from trackmine.schemas import LONG_SOURCE, RAW_COLUMNS, SOURCE_NAMES

SPLIT_PATTERN = r"\s+|,"
# Java's \s covers blanks, tabs, carriage returns, form feeds and vertical tabs.
EDGE_BLANKS = r"^\s+|\s+$"


def _tokens(text: F.Column) -> F.Column:
    return F.split(F.regexp_replace(text, EDGE_BLANKS, ""), SPLIT_PATTERN, -1)


def _stripped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, EDGE_BLANKS, "")


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: field count of the header and the 1-based position of each source column.

    A position of 0 means the header lacks that column; ``complete`` is true when none is
    missing.
    """
    head = lines.filter(F.col("line_no") == 0).select(
        "recording_id", F.transform(_tokens(F.col("text")), lambda t: F.lower(F.trim(t))).alias("_h")
    )
    # repeated copies of a header line are identical, so any one of them will do
    head = head.dropDuplicates(["recording_id"])
    pos = {f"_p_{c}": F.array_position(F.col("_h"), c.lower()) for c in SOURCE_NAMES}
    out = head.select("recording_id", F.size("_h").alias("_width"), *[v.alias(k) for k, v in pos.items()])
    complete = F.lit(True)
    for k in pos:
        complete = complete & (F.col(k) > 0)
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_p_{c}") == 0, F.lit(c)) for c in SOURCE_NAMES])
    )
    return out.withColumns({"complete": complete, "missing_columns": missing})


def _classified(lines: DataFrame) -> DataFrame:
    """Every non-header line with its header, its tokens and the reason it is dropped, if any."""
    heads = header_positions(lines)
    body = lines.filter(F.col("line_no") != 0).select(
        "recording_id", "line_no", "text", _tokens(F.col("text")).alias("_tok")
    )
    j = body.join(heads, "recording_id", "left")
    blank = _stripped(F.col("text")) == ""
    reason = (
        F.when(~F.coalesce(F.col("complete"), F.lit(False)), "no_header_match")
        .when(blank, "blank")
        .when(F.size("_tok") > F.col("_width"), "too_long")
    )
    return j.withColumn("reason", reason)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every data line as a typed raw observation, with ``reason`` where the scan drops it."""
    fields = _classified(lines).select(
        "recording_id", "line_no", "reason",
        *[F.get(F.col("_tok"), F.when(F.col(f"_p_{c}") > 0, F.col(f"_p_{c}") - 1)).alias(c) for c in SOURCE_NAMES],
    )
    values = {}
    for c in SOURCE_NAMES:
        v = parse_decimal(F.col(c))
        values[c] = truncate_to_long(v) if c in LONG_SOURCE else v
    return fields.select("recording_id", "line_no", *[values[c].alias(c) for c in SOURCE_NAMES], "reason")


def text_scan(lines: DataFrame) -> DataFrame:
    """Typed raw observations, one row per kept data line; duplicates are kept."""
    return parsed_lines(lines).filter(F.col("reason").isNull()).select(*RAW_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Dropped non-header lines with the reason: blank, too_long or no_header_match."""
    out = _classified(lines).filter(F.col("reason").isNotNull())
    return out.select("recording_id", "line_no", "reason", "text")


def scan_report(lines: DataFrame, dropped: DataFrame | None = None) -> DataFrame:
    """Per file: dropped lines by reason and the source columns its header lacks.

    ``dropped`` (recording_id, reason) are the dropped lines, where they are known already.
    """
    dropped = (rejected_lines(lines) if dropped is None else dropped).groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("dropped_lines"),
        F.count_if(F.col("reason") == "blank").alias("blank_lines"),
        F.count_if(F.col("reason") == "too_long").alias("too_long_lines"),
        F.count_if(F.col("reason") == "no_header_match").alias("unmatched_lines"),
    )
    heads = header_positions(lines).select("recording_id", "missing_columns")
    files = lines.select("recording_id").distinct()
    out = files.join(heads, "recording_id", "left").join(dropped, "recording_id", "left")
    return out.fillna(0, ["dropped_lines", "blank_lines", "too_long_lines", "unmatched_lines"])


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over a ``trajectory_lines`` view stating what the scan keeps and drops.

_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_value(c: str) -> str:
    tok = f"tok[p_{c}]"
    v = f"CASE WHEN regexp_full_match({tok}, '{_DEC}') THEN TRY_CAST({tok} AS DOUBLE) END"
    v = f"CASE WHEN isfinite({v}) THEN {v} END"
    return f"TRY_CAST(trunc({v}) AS BIGINT) AS {c}" if c in LONG_SOURCE else f"{v} AS {c}"


_POSITIONS = ", ".join(f"coalesce(list_position(hn, '{c.lower()}'), 0) AS p_{c}" for c in SOURCE_NAMES)
_COMPLETE = " AND ".join(f"p_{c} > 0" for c in SOURCE_NAMES)

_LINES_CTE = rf"""
WITH l AS (SELECT recording_id, line_no, text, regexp_replace(text, '^\s+|\s+$', '', 'g') AS s
           FROM trajectory_lines),
t AS (SELECT *, regexp_split_to_array(s, '\s+|,') AS tok FROM l),
h AS (SELECT recording_id, list_transform(tok, lambda x: lower(trim(x))) AS hn FROM t WHERE line_no = 0
      QUALIFY row_number() OVER (PARTITION BY recording_id) = 1),
hp AS (SELECT recording_id, len(hn) AS width, {_POSITIONS} FROM h),
c AS (SELECT t.*, hp.width, hp.* EXCLUDE (recording_id, width),
             CASE WHEN hp.recording_id IS NULL OR NOT ({_COMPLETE}) THEN 'no_header_match'
                  WHEN t.s = '' THEN 'blank'
                  WHEN len(t.tok) > hp.width THEN 'too_long' END AS reason
      FROM t LEFT JOIN hp USING (recording_id) WHERE t.line_no <> 0)"""

TEXT_SCAN_SQL = f"""{_LINES_CTE}
SELECT recording_id, line_no, {", ".join(_sql_value(c) for c in SOURCE_NAMES)}
FROM c WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""{_LINES_CTE}
SELECT recording_id, line_no, reason, text FROM c WHERE reason IS NOT NULL
"""
