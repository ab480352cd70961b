"""Text helpers that Spark's built-in functions cannot express."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalization (composed form), batched through Arrow; null stays null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


@F.pandas_udf(T.StringType())
def tidy(s: pd.Series) -> pd.Series:
    """Composed Unicode form (NFC) without surrounding white space of any kind; null if nothing is left."""
    return s.map(lambda v: unicodedata.normalize("NFC", v).strip() or None if isinstance(v, str) else None)
