"""Landed CSV files, stored one row per physical line, parsed by their own headers.

Line 1 of each file is its header. Sources spell and order the header
differently, so each header is mapped to clean snake-case names and every
data line is read through its own file's names. The header of each file is
one small row joined to that file's lines, so even a file holding a large
part of all lines is spread over many tasks.

Field rules: fields are comma-separated; a field starting with a double
quote ends at the next lone quote and doubled quotes inside stand for one
quote. Text behind that quote still belongs to the field, and a quote that is
never closed takes the rest of the line. An empty line, a line whose field
count differs from its header's and all lines of a file without a header go
to quarantine instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import MISSING_TOKENS, clean_header

SALE_FIELDS = ("sale_date", "product_id", "store_id", "company", "quantity", "unit_price", "revenue")
STORE_FIELDS = ("store_id", "territory", "region", "store_cluster")
PRODUCT_FIELDS = ("product_id", "category", "product_name")

# All repeats are possessive, so that a long line needs no stack to go back over.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# One field and the comma before it (a comma is put before every line).
FIELD_PATTERN = rf',({_QUOTED}(?:"[^,]*+)?+|[^,"][^,]*+|)'
# The text inside a field's quotes and the text behind them.
QUOTED_PATTERN = rf'(?s)^"({_QUOTED[1:]})"?+(.*)$'


def strip_line(c: Column | str) -> Column:
    """The line without a leading byte-order mark and trailing carriage returns."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r+$", "")


def normalize_headers(lines: DataFrame, dot: str = "") -> DataFrame:
    """One row per file and header field: raw name, clean name and collision flag.

    ``dot`` takes the place of each dot in a name.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", strip_line("line").alias("header"))
    fields = headers.select("file_name", F.posexplode(F.split("header", ",", -1)).alias("pos", "raw_name"))
    named = fields.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_header("raw_name", dot).alias("clean_name"),
    )
    same = Window.partitionBy("file_name", "clean_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(same) > 1)


def header_names(lines: DataFrame, dot: str = "") -> DataFrame:
    """(file_name, names): each file's clean names in field order.

    Evaluating a file whose clean names collide raises an error.
    """
    fields = normalize_headers(lines, dot)
    per_file = fields.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "clean_name"))).alias("__fields"),
        F.max(F.col("collides").cast("int")).alias("__collides"),
    )
    names = F.transform("__fields", lambda f: f["clean_name"])
    checked = F.when(
        F.col("__collides") == 1,
        F.raise_error(F.concat(F.lit("colliding header names in "), F.col("file_name"))),
    ).otherwise(names)
    return per_file.select("file_name", checked.alias("names"))


def _unquote(field: Column) -> Column:
    inside = F.regexp_replace(F.regexp_extract(field, QUOTED_PATTERN, 1), '""', '"')
    text = F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, QUOTED_PATTERN, 2))).otherwise(field)
    return F.when(text.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)


def parse_lines(lines: DataFrame, fields: Sequence[str] = SALE_FIELDS, dot: str = "") -> DataFrame:
    """All data lines: file_name, line_no, line, reason and the wanted fields.

    ``reason`` says why a line is rejected and is null for a good one. Fields
    are text, untrimmed; missing-value tokens become null, and so does a
    field that the file's header lacks. Other fields are dropped.
    """
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line", strip_line("line").alias("text"))
    parsed = data.join(header_names(lines, dot), "file_name", "left").withColumn(
        "values", F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_PATTERN), 1)
    )
    reason = (
        F.when(F.col("names").isNull(), F.lit("no_header"))
        .when(F.col("text") == "", F.lit("empty_line"))
        .when(F.size("values") != F.size("names"), F.lit("field_count"))
    )
    judged = parsed.withColumn("reason", reason)
    by_name = F.when(F.col("reason").isNull(), F.map_from_arrays("names", "values"))
    return judged.select(
        "file_name", "line_no", "line", "reason", *[_unquote(F.try_element_at(by_name, F.lit(name))).alias(name) for name in fields]
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """The parsed lines that were not rejected."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: every rejected line as stored, with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_landed_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sale lines, quarantine) parsed from landed CSV lines."""
    parsed = parse_lines(lines)
    return good_lines(parsed), rejected_lines(parsed)


def preview_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` data lines (after the header) of every landed file, as stored."""
    return lines.where((F.col("line_no") >= 2) & (F.col("line_no") <= n + 1)).select("file_name", "line_no", "line")
