"""Raw comma-separated files with a header, read the way the source data was profiled.

Every column is read as text (no type inference: ids such as '001' stay
text); doubled quotes escape a quote; a field equal to one of the usual
missing-value tokens becomes null. Quoted line breaks need ``multiline``,
which makes a file unsplittable, so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions.headers import with_clean_headers

# Texts that the pandas CSV reader treats as missing by default.
PANDAS_MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def read_csv_table(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    clean_headers: bool = True,
    missing: tuple[str, ...] = PANDAS_MISSING_TOKENS,
) -> DataFrame:
    """A CSV file or folder of CSV files sharing one header, as text columns."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("emptyValue", "")
        .csv(path)
    )
    cleaned = df.select(
        *[
            F.when(F.col(f"`{c}`").isin(*missing), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )
    return with_clean_headers(cleaned) if clean_headers else cleaned
