"""Text normalisation for extract fields and lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw field texts that mean "no value" in the landed extracts (matched exactly,
# before any trimming); whitespace-only fields count as missing too.
NA_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "#N/A", "None", "-", "<NA>", ""]

# Unicode whitespace (the White_Space property) plus the ASCII information
# separators that Python's str.split/strip also treat as whitespace, spelled
# out so Java's regex engine need not run in its slower Unicode mode.
WHITESPACE_CLASS = r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_na_tokens(c: Column | str) -> Column:
    """Null for an NA token (exact raw text), else the raw text."""
    c = _col(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def normalize_text(c: Column | str) -> Column:
    """Collapse whitespace runs to one space, trim, and turn the text 'nan' into null.

    Letter case is kept; null stays null.
    """
    collapsed = F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))
    return F.nullif(collapsed, F.lit("nan"))


def clean_text(c: Column | str) -> Column:
    """The cleaning of every extract field: NA tokens and blank or whitespace-only
    fields become null, then :func:`normalize_text`.

    A whitespace-only field is exactly one that normalises to the empty text,
    so one regular-expression pass serves both steps.
    """
    return F.nullif(normalize_text(null_na_tokens(c)), F.lit(""))
