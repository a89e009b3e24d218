"""Column expressions for the cleaning rules.

All rules are built from Spark's own functions so that they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharelens.settings import AMOUNT_TYPE, Labels

# The Unicode White_Space characters, removed from both ends of every text.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A number: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent. Rejects '1,5', '1d', '0x1p3', 'NaN' and 'inf'.
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# A date: year, month and day; the month and day may have one digit.
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"
# The same with nothing after it, not even a line end.
BARE_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"

# Field texts that landed CSV files use for a missing value.
MISSING_TOKENS = ("", "NA", "#N/A", "null", "NaN", "N/A", "None")

# Characters between the words of a header field; a column name has '_' there.
WORD_BREAKS = " -/"

_DAY_MICROS = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Text with white space removed at both ends; case kept, null stays null."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def normalized_label(c: Column | str) -> Column:
    """Trimmed, lower-cased text, for comparing labels."""
    return F.lower(clean_text(c))


def segment(company: Column | str, labels: Labels = Labels()) -> Column:
    """'focal', 'chain' or 'other' for a raw company text."""
    label = normalized_label(company)
    return (
        F.when(label == F.lit(labels.focal.lower()), F.lit("focal"))
        .when(label == F.lit(labels.chain.lower()), F.lit("chain"))
        .otherwise(F.lit("other"))
    )


def is_exact_amount(c: Column | str) -> Column:
    """True when the trimmed text is a number that fits the amount type."""
    text = clean_text(c)
    return F.coalesce(
        text.rlike(NUMBER_PATTERN) & text.try_cast(AMOUNT_TYPE).isNotNull(),
        F.lit(False),
    )


def _number(c: Column | str, dtype: str) -> Column:
    """A number text as ``dtype``, else null. Most texts need no trimming, which costs more than the pattern."""
    raw, text = _col(c).cast("string"), clean_text(c)
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast(dtype)).when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))


def exact_amount(c: Column | str, default: int | None = 0) -> Column:
    """Exact decimal of a number text, rounded half-up to 9 decimals.

    Texts that are not plain numbers (null, 'NA', 'NaN', 'inf', '1,5', '1d')
    and numbers of 10^14 or more give ``default`` (0 unless given).
    """
    value = _number(c, AMOUNT_TYPE)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(AMOUNT_TYPE))


def coerce_double(c: Column | str) -> Column:
    """A number text as a double; 'inf' and '-inf' in any case give infinities.

    Anything else that is not a plain number (including 'NaN', '1,5', '1d',
    hexadecimal, empty and null) gives null.
    """
    lowered = F.lower(clean_text(c))
    return (
        _number(c, "double")
        .when(lowered == F.lit("inf"), F.lit(float("inf")))
        .when(lowered == F.lit("-inf"), F.lit(float("-inf")))
    )


def passes_number_rule(c: Column | str) -> Column:
    """True when ``coerce_double`` gives a value (infinities included)."""
    raw, text = _col(c).cast("string"), clean_text(c)
    lowered = F.lower(text)
    return F.coalesce(
        raw.rlike(NUMBER_PATTERN) | text.rlike(NUMBER_PATTERN) | lowered.isin("inf", "-inf"), F.lit(False)
    )


def parse_sale_date(c: Column | str) -> Column:
    """Date of a text whose first 10 trimmed characters are a real y-m-d date.

    '2024-01-05 10:30:00' gives 2024-01-05; '05/03/2024', '2023-02-30',
    '2023' and '2022-07' give null.
    """
    raw, head = _col(c).cast("string"), F.substring(clean_text(c), 1, 10)
    bare = F.when(raw.rlike(BARE_DATE_PATTERN), raw.try_cast("date"))
    return bare.when(head.rlike(DATE_PATTERN), head.try_cast("date"))


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def day_start(d: Column | str) -> Column:
    """The instant at which a date starts, midnight UTC."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(_DAY_MICROS))


def percent(part: Column | str, whole: Column | str, default: float | None = None) -> Column:
    """100 × (part / whole) as a double; ``default`` (null unless given) when
    the whole is 0 or null.

    The ratio is taken first, so equal parts and wholes give exactly 100.0
    and equal ratios tie exactly when ranked.
    """
    ratio = F.lit(100.0) * F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    if default is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(default)))


def clean_header(c: Column | str, dot: str = "") -> Column:
    """Snake-case name of a raw header field.

    Trims white space, lower-cases, turns each space, '-' and '/' into '_'
    and each '.' into ``dot``; accents and repeated '_' are kept.
    """
    words = F.translate(F.lower(clean_text(c)), WORD_BREAKS, "_" * len(WORD_BREAKS))
    return F.replace(words, F.lit("."), F.lit(dot))
