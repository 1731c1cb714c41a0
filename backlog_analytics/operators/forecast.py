"""Six-month-ahead forecasts of each specialty and case type's waiting list.

Spark does the heavy part: it reduces the fact to one value per series and
month end (a few dozen points per series) and shuffles by series. Each series
is then fitted in ``applyInPandas``, a small numpy routine per group, bounded
by the number of month ends rather than by the data volume.

The model is a level forecast chosen per series by validation on the series'
own most recent points: the median or mean of the last few values, simple
exponential smoothing, or the last value. Snapshot series are noisy with
one-off spikes, so robust levels usually beat repeating the last value;
:func:`forecast_backtest` measures that on held-out month ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["specialty_name", "case_type"]
HORIZON = 6
MIN_POINTS = 12
FORECAST_SCHEMA = ("specialty_name string, case_type string, archive_date date, horizon int, "
                   "forecast_total double, naive_total double")


def _ses(values: np.ndarray, alpha: float) -> float:
    level = values[0]
    for v in values[1:]:
        level = alpha * v + (1 - alpha) * level
    return float(level)


CANDIDATES = {
    "median_6": lambda v: float(np.median(v[-6:])),
    "median_12": lambda v: float(np.median(v[-12:])),
    "median_3": lambda v: float(np.median(v[-3:])),
    "mean_12": lambda v: float(np.mean(v[-12:])),
    "mean_6": lambda v: float(np.mean(v[-6:])),
    "ses_0.2": lambda v: _ses(v, 0.2),
    "ses_0.5": lambda v: _ses(v, 0.5),
    "last": lambda v: float(v[-1]),
}


def choose_level(values: np.ndarray, holdout: int = HORIZON) -> float:
    """Fit every candidate on all but the last ``holdout`` values, keep the one with the
    smallest absolute error on them, and refit it on all values (never negative)."""
    if len(values) > holdout + 2:
        fit, check = values[:-holdout], values[-holdout:]
        errors = {name: float(np.mean(np.abs(check - fn(fit)))) for name, fn in CANDIDATES.items()}
        best = min(CANDIDATES, key=lambda name: errors[name])
    else:
        best = "median_12"
    return max(0.0, CANDIDATES[best](values))


def _forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("archive_date")
        origin = pd.Timestamp(pdf["_origin"].iloc[0])
        history = pdf[pd.to_datetime(pdf["archive_date"]) <= origin]
        values = history["value"].to_numpy(dtype=float)
        if len(values) == 0:
            return pd.DataFrame(columns=["specialty_name", "case_type", "archive_date", "horizon",
                                         "forecast_total", "naive_total"])
        level, naive = choose_level(values), float(values[-1])
        targets = [(origin + pd.offsets.MonthEnd(h)).date() for h in range(1, horizon + 1)]
        return pd.DataFrame({"specialty_name": pdf["specialty_name"].iloc[0], "case_type": pdf["case_type"].iloc[0],
                             "archive_date": targets, "horizon": list(range(1, horizon + 1)),
                             "forecast_total": level, "naive_total": naive})
    return run


def month_end_series(f: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One value per series and month-end snapshot (off-month-end snapshots ignored)."""
    keys = keys or SERIES
    d = F.col("archive_date")
    return f.where(d == F.last_day(d)).groupBy(*keys, "archive_date").agg(F.sum("total").alias("value"))


def _latest(series: DataFrame) -> Column:
    """The table's latest month end, whichever series has it."""
    return series.select(F.max("archive_date")).scalar()


def _eligible(series: DataFrame, min_points: int) -> DataFrame:
    w = Window.partitionBy(*SERIES)
    return series.withColumn("_points", F.count(F.lit(1)).over(w)).where(F.col("_points") >= min_points)


def _run(series: DataFrame, origin: Column, horizon: int) -> DataFrame:
    return (series.withColumn("_origin", origin).groupBy(*SERIES)
            .applyInPandas(_forecast_group(horizon), FORECAST_SCHEMA))


def waitlist_forecast(f: DataFrame, horizon: int = HORIZON, min_points: int = MIN_POINTS) -> DataFrame:
    """Forecasts for the ``horizon`` month ends after the table's latest month end,
    for every series with values at ``min_points`` or more month ends."""
    series = month_end_series(f)
    return _run(_eligible(series, min_points), _latest(series), horizon).drop("naive_total")


def forecast_backtest(f: DataFrame, horizon: int = HORIZON, min_points: int = MIN_POINTS) -> DataFrame:
    """Refit without the last ``horizon`` month ends and score the forecasts of them.

    One row: the model's mean absolute error, the error of repeating each
    series' last value, and how many points were scored.
    """
    all_series = month_end_series(f)
    series = _eligible(all_series, min_points)
    cutoff = F.last_day(F.add_months(_latest(all_series), -horizon))
    train = series.where(F.col("archive_date") <= cutoff)
    actual = series.where(F.col("archive_date") > cutoff).select(*SERIES, "archive_date", "value")
    scored = _run(train, cutoff, horizon).join(actual, [*SERIES, "archive_date"])
    return scored.agg(F.avg(F.abs(F.col("forecast_total") - F.col("value"))).alias("model_mae"),
                      F.avg(F.abs(F.col("naive_total") - F.col("value"))).alias("naive_mae"),
                      F.count(F.lit(1)).alias("points"))
