"""Parser of uploaded lab CSV files held as text bodies, one body per upload row.

Each body is a header line and data lines (LF or CRLF line ends). Blank lines are skipped and
the remaining data lines are numbered from 1 within the upload. A line is split on commas; with
exactly 13 fields the type text loses one surrounding pair of double quotes (no trimming), a
number field that is empty or 'NA' is NULL, and any other field must be a decimal number
(quality an integer) or the line is malformed. A line with another field count is malformed and
all its values are NULL.

All of it is column expressions over the exploded lines, so parsing runs in generated code on
every task, and an upload's line numbers come from its own array positions without a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.schemas import UPLOAD_HEADER, WINE_MEASURES

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"
FIELD_COUNT = 13


def _number(field: Column, pattern: str, cast: str) -> tuple[Column, Column]:
    missing = (field == "") | (field == "NA")
    value = F.when(~missing & field.rlike(pattern), field.try_cast(cast))
    bad = ~missing & value.isNull()  # not a number, or one that the type cannot hold
    return value, bad


def body_lines(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per non-blank data line: input columns except the body, plus ``line_no``,
    ``line`` and ``header`` (the first line of its body)."""
    lines = F.split(F.col(body), "\n")
    cleaned = F.transform(lines, lambda x: F.regexp_replace(x, "\r$", ""))
    data = F.filter(F.slice(cleaned, 2, 1 << 30), lambda x: F.trim(x) != "")
    keep = [c for c in df.columns if c != body]
    return (df.select(*keep, F.element_at(cleaned, 1).alias("header"), F.posexplode(data).alias("_pos", "line"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed columns and a ``malformed`` flag for every data line."""
    fields = F.split(F.col("line"), ",", -1)
    complete = F.size(fields) == FIELD_COUNT
    raw_type = F.try_element_at(fields, F.lit(1))
    quoted = raw_type.startswith('"') & raw_type.endswith('"') & (F.length(raw_type) >= 2)
    type_text = F.when(quoted, F.substring(raw_type, F.lit(2), F.length(raw_type) - 2)).otherwise(raw_type)
    values, bads = {}, []
    for i, name in enumerate(WINE_MEASURES):
        v, bad = _number(F.try_element_at(fields, F.lit(i + 2)), DECIMAL, "double")
        values[name] = v
        bads.append(bad)
    q, qbad = _number(F.try_element_at(fields, F.lit(FIELD_COUNT)), INTEGER, "bigint")
    bads.append(qbad)
    any_bad = F.lit(False)
    for b in bads:
        any_bad = any_bad | F.coalesce(b, F.lit(False))
    out = lines.withColumn("type", F.when(complete, type_text))
    for name, v in values.items():
        out = out.withColumn(name, F.when(complete, v))
    out = out.withColumn("quality", F.when(complete, q))
    return out.withColumn("malformed", ~complete | any_bad)


def parse_uploads(df: DataFrame) -> DataFrame:
    """Every data line of every upload body, typed: upload_id, line_no, type, the 11 measurements,
    quality, malformed; plus ``header_ok`` (the body's header is the declared one)."""
    parsed = parse_lines(body_lines(df))
    return parsed.withColumn("header_ok", F.col("header") == F.lit(UPLOAD_HEADER))
