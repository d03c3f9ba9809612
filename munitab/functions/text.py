"""Unicode normalisation of names.

Spark has no built-in Unicode normalisation, so NFC runs as an Arrow-batched
pandas UDF over the (small) name columns; everything around it stays a JVM
expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from munitab.functions.columns import strip_spaces


@pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each text; null stays null."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def name_key(c: Column | str) -> Column:
    """Comparison key of a place name: NFC, trimmed, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_spaces(nfc(col)))
