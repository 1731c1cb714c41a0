"""Waiting-time band labels: repair rules and ranks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog_analytics.functions.text import WHITESPACE_RUN

# The seven recognised waiting-time bands, shortest first; their rank is the
# 1-based position in this list.
KNOWN_BANDS = ["0-3 Months", "3-6 Months", "6-9 Months", "9-12 Months",
               "12-15 Months", "15-18 Months", "18+ Months"]
UNKNOWN_LABEL = "Unknown"
UNKNOWN_RANK = 99

# Ordered substring repairs for band labels, applied one after another to the
# whitespace-normalised label (old text, new text).
BAND_FIXES = [
    ("Months +", "Months+"), ("Month +", "Month+"),
    ("18 Months+", "18+ Months"),
    ("0- 3 Months", "0-3 Months"), ("3- 6 Months", "3-6 Months"),
    ("6- 9 Months", "6-9 Months"), ("9- 12 Months", "9-12 Months"),
    ("12- 15 Months", "12-15 Months"), ("15- 18 Months", "15-18 Months"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fix_band_labels(c: Column | str, rules: list[tuple[str, str]] | None = None,
                    normalized: bool = False) -> Column:
    """Normalise whitespace (skipped when ``normalized``), then apply the ordered repairs.

    Null stays null. The rules cascade: ``18 Months +`` becomes ``18 Months+``
    and then ``18+ Months``, while ``18 Month +`` ends as the unrecognised
    ``18 Month+``.
    """
    start = _col(c) if normalized else F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))
    return reduce(lambda acc, rule: F.replace(acc, F.lit(rule[0]), F.lit(rule[1])),
                  rules if rules is not None else BAND_FIXES, start)


def _rank_map(include_unknown: bool) -> Column:
    pairs = [(label, i + 1) for i, label in enumerate(KNOWN_BANDS)]
    if include_unknown:
        pairs.append((UNKNOWN_LABEL, UNKNOWN_RANK))
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def band_order(c: Column | str) -> Column:
    """Rank 1-7 for the known bands, 99 for ``Unknown``, null for anything else."""
    return F.try_element_at(_rank_map(True), _col(c)).cast("int")


def band_sort_key(c: Column | str) -> Column:
    """Rank 1-7 for the known bands and 99 for every other label, null included."""
    return F.coalesce(F.try_element_at(_rank_map(False), _col(c)), F.lit(UNKNOWN_RANK)).cast("int")


def is_known_band(c: Column | str) -> Column:
    """True for exactly one of the seven recognised labels (case-sensitive)."""
    return _col(c).isin(*KNOWN_BANDS)
