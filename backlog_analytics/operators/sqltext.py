"""Text builders for the DuckDB reference queries kept beside each operator.

DuckDB divides decimals as doubles, so exact half-away-from-zero rounding of a
ratio of integers is written with integer arithmetic instead.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, scale: int = 2, factor: int = 1) -> str:
    """DuckDB text for ``round(factor * num / den, scale)``, null on a zero denominator."""
    mult = 2 * factor * 10 ** scale
    return (f"(CAST(sign({num}) * sign({den}) * ((CAST({mult} AS HUGEINT) * abs({num}) + abs({den})) "
            f"// (2 * abs(nullif({den}, 0)))) AS DOUBLE) / {10 ** scale})")


def pct_change_sql(curr: str, prev: str) -> str:
    """DuckDB text for ``100 * (curr - prev) / prev`` to 2 places, null when prev is null or 0."""
    return ratio_sql(f"(({curr}) - ({prev}))", f"({prev})", factor=100)


LATEST = "(SELECT max(archive_date) FROM waitlist_fact)"
BAND_RANK_SQL = ("CASE time_bands WHEN '0-3 Months' THEN 1 WHEN '3-6 Months' THEN 2 WHEN '6-9 Months' THEN 3 "
                 "WHEN '9-12 Months' THEN 4 WHEN '12-15 Months' THEN 5 WHEN '15-18 Months' THEN 6 "
                 "WHEN '18+ Months' THEN 7 ELSE 99 END")

# Unicode whitespace plus the ASCII separators, spelled out for RE2 (whose \s is ASCII only).
WS_CLASS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
            r"\x{205f}\x{3000}]")
NA_TOKENS_SQL = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '#N/A', 'None', '-', '<NA>', '')"


def normalize_text_sql(x: str) -> str:
    """DuckDB text for whitespace collapse, trim and 'nan' to null."""
    return f"nullif(trim(regexp_replace({x}, '{WS_CLASS}+', ' ', 'g')), 'nan')"


def clean_text_sql(x: str) -> str:
    """DuckDB text for NA tokens to null, then :func:`normalize_text_sql`."""
    guarded = f"(CASE WHEN {x} IN {NA_TOKENS_SQL} OR regexp_full_match({x}, '{WS_CLASS}*') THEN NULL ELSE {x} END)"
    return normalize_text_sql(guarded)


def parse_date_sql(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '\d{{1,2}}-\d{{1,2}}-\d{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d-%m-%Y') AS DATE) END)")


def parse_number_sql(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


def fix_bands_sql(x: str) -> str:
    rules = [("Months +", "Months+"), ("Month +", "Month+"), ("18 Months+", "18+ Months"),
             ("0- 3 Months", "0-3 Months"), ("3- 6 Months", "3-6 Months"),
             ("6- 9 Months", "6-9 Months"), ("9- 12 Months", "9-12 Months"), ("12- 15 Months", "12-15 Months"),
             ("15- 18 Months", "15-18 Months")]
    out = f"trim(regexp_replace({x}, '{WS_CLASS}+', ' ', 'g'))"
    for old, new in rules:
        out = f"replace({out}, '{old}', '{new}')"
    return out
