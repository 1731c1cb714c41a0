"""Case- and accent-folding of labels, a small vectorised helper for label audits."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold_one(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_one, na_action="ignore")


def fold_case_accents(c: Column | str) -> Column:
    """Lower case with accents removed (canonical decomposition, combining marks dropped).

    Apply it to distinct labels after aggregation: it runs in Python, batched
    through Arrow, so it should never sit on a per-row hot path.
    """
    return _fold(F.col(c) if isinstance(c, str) else c)
