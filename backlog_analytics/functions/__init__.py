"""Column expressions: text normalisation, parsing, band repair, ratios."""

from backlog_analytics.functions.bands import (
    BAND_FIXES, KNOWN_BANDS, UNKNOWN_LABEL, band_order, band_sort_key, fix_band_labels, is_known_band)
from backlog_analytics.functions.calc import calendar_features, pct_change, ratio
from backlog_analytics.functions.parsing import parse_date, parse_number
from backlog_analytics.functions.text import NA_TOKENS, clean_text, normalize_text, null_na_tokens

__all__ = [
    "BAND_FIXES", "KNOWN_BANDS", "UNKNOWN_LABEL", "band_order", "band_sort_key", "fix_band_labels",
    "is_known_band", "calendar_features", "pct_change", "ratio", "parse_date", "parse_number",
    "NA_TOKENS", "clean_text", "normalize_text", "null_na_tokens",
]
