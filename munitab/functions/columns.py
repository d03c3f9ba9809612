"""Column expressions for the cleaning rules.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.  Each function takes and returns a
``Column`` and never raises on bad input: junk becomes null, as the published
files are full of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from munitab import catalog

# A plain decimal number: optional sign, '.' as decimal point, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# First number of a text written with ',' as decimal mark and '.' as grouping.
LOCALE_NUMBER = r"-?(?:\d[\d.]*(?:,\d*)?|,\d+)(?:[eE][+-]?\d+)?"
# Saved file name of a download link: what follows the first 'download/'.
DOWNLOAD_NAME = r"(?s)download/(.*\..*)\z"
# Leading and trailing white space, no-break space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Trim white space, including no-break spaces, at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def cast_numeric_lenient(c: Column | str) -> Column:
    """Text to double the way R's ``as.numeric`` reads it; anything else is null.

    '12' -> 12, '-3' -> -3, '1.234' -> 1.234, '1e3' -> 1000; '', '-', '1,5',
    '1.234.567', letters, 'Inf', 'NaN' and numbers beyond a double ('1e999') -> null.
    """
    text = strip_spaces(c)
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_NUMBER) & (F.abs(number) < F.lit(float("inf"))), number)


def whole_number_key(c: Column | str) -> Column:
    """Commune code as bigint: a plain number that is whole, else null.

    '05101' -> 5101, '13101.0' -> 13101, ' 13101 ' -> 13101; '13101.5', 'abc',
    '' -> null.  Fractional codes are rejected rather than truncated so that
    they cannot fall into a match.
    """
    x = cast_numeric_lenient(c)
    return F.when(F.floor(x) == x, x.try_cast("bigint"))


def parse_locale_number(c: Column | str) -> Column:
    """First number in a text with ',' as decimal mark and '.' as grouping.

    '1.234,5' -> 1234.5, '12,75' -> 12.75, 'aprox 7,25 t' -> 7.25,
    '12.5' -> 125 (the dot groups), 's/i' -> null.
    """
    found = F.nullif(F.regexp_extract(_col(c), LOCALE_NUMBER, 0), F.lit(""))
    normal = F.translate(F.regexp_replace(found, r"\.", ""), ",", ".")
    return normal.try_cast("double")


def month_number_map() -> Column:
    """Map from lower-case month label to month number 1-12.

    Spanish and English names and the numbers 1-12 (also zero-padded).
    """
    pairs: dict[str, int] = {}
    for i, name in enumerate(catalog.SPANISH_MONTHS, start=1):
        pairs[name.lower()] = i
    for i, name in enumerate(catalog.ENGLISH_MONTHS, start=1):
        pairs[name.lower()] = i
    for i in range(1, 13):
        pairs[str(i)] = i
        pairs[f"{i:02d}"] = i
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v))])


def month_start_date(year: Column | str, month_label: Column | str) -> Column:
    """First day of the month named by a label, or null for unknown labels."""
    month = F.try_element_at(month_number_map(), F.lower(_col(month_label)))
    return F.when(month.isNotNull(), F.make_date(_col(year), month, F.lit(1)))


def classify_treatment(
    c: Column | str,
    recovery=catalog.RECOVERY_TREATMENTS,
    pattern: str = catalog.RECOVERY_PATTERN,
) -> Column:
    """'Valorización' for a recovery treatment, 'Eliminación' for anything else.

    Membership is exact and case-sensitive; the pattern is an unanchored regex.
    Null is disposal.
    """
    t = _col(c)
    is_recovery = F.coalesce(t.isin(*recovery) | t.rlike(pattern), F.lit(False))
    return F.when(is_recovery, F.lit(catalog.RECOVERY)).otherwise(F.lit(catalog.DISPOSAL))


def concat_url(prefix: str, c: Column | str) -> Column:
    """Prefix a host or folder to a relative value."""
    return F.concat(F.lit(prefix), _col(c))


def download_file_name(c: Column | str) -> Column:
    """Text after the first 'download/' when it contains a '.', else null."""
    return F.nullif(F.regexp_extract(_col(c), DOWNLOAD_NAME, 1), F.lit(""))


def decimal_comma_text(c: Column | str) -> Column:
    """Render a double with ',' as decimal mark and no grouping or exponent.

    1.5 -> '1,5', 12.0 -> '12', 1e7 -> '10000000'.  Values are rounded to ten
    decimal places.
    """
    fixed = _col(c).try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.when(_col(c).isNotNull(), F.translate(trimmed, ".", ","))


def unix_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
