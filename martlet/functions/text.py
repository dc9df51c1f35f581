"""Unicode text keys, computed as vectorized (Arrow-batched) pandas UDFs.

Spark SQL has no Unicode normalization, so these two small helpers run in
Python.  Callers apply them to *distinct* strings and join the keys back, so
the Python work grows with the vocabulary, not with the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def place_key(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case, trim, collapse spaces."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


def folded_text(text: str | None) -> str | None:
    """Compatibility-compose (NFKC), then lower-case with the default Unicode mapping."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).lower()


@F.pandas_udf(T.StringType())
def place_key_udf(s: pd.Series) -> pd.Series:
    return s.map(place_key, na_action="ignore")


@F.pandas_udf(T.StringType())
def folded_text_udf(s: pd.Series) -> pd.Series:
    return s.map(folded_text, na_action="ignore")
