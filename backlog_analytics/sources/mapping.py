"""The specialty lookup: normalised keys and groups, and an opt-in uniqueness check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_analytics.functions import normalize_text
from backlog_analytics.operators.sqltext import normalize_text_sql


def load_specialty_mapping(raw: DataFrame, key: str = "specialty", group: str = "specialty_group") -> DataFrame:
    """Normalise the lookup's text so it joins to cleaned extracts.

    Whitespace runs collapse to one space, ends are trimmed and the text
    'nan' becomes null; letter case is kept. Repeated rows and repeated keys are
    kept: the lookup is trusted, and a repeated key multiplies fact rows on join
    (see :func:`mapping_key_conflicts`). A lookup without a group column is an
    error.
    """
    if group not in raw.columns:
        raise ValueError(f"specialty lookup has no '{group}' column (columns: {raw.columns})")
    out = raw.withColumn(group, normalize_text(group))
    if key in raw.columns:
        out = out.withColumn(key, normalize_text(key))
    return out


def mapping_key_conflicts(mapping: DataFrame, key: str = "specialty", group: str = "specialty_group") -> DataFrame:
    """Normalised keys occurring in more than one row, with their row and distinct-group counts.

    ``n_groups`` above 1 is a conflict; equal groups are plain repeats. Keys
    compare exactly, so letter-case variants are different keys.
    """
    return (mapping.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(group).alias("n_groups"))
            .where(F.col("n_rows") > 1))


LOAD_SPECIALTY_MAPPING_SQL = f"""
SELECT {normalize_text_sql('specialty')} AS specialty, {normalize_text_sql('specialty_group')} AS specialty_group,
       hipe_code
FROM specialty_map
"""
MAPPING_KEY_CONFLICTS_SQL = f"""
SELECT specialty, count(*) AS n_rows, count(DISTINCT specialty_group) AS n_groups
FROM ({LOAD_SPECIALTY_MAPPING_SQL}) WHERE specialty IS NOT NULL
GROUP BY specialty HAVING count(*) > 1
"""
