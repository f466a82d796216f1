"""Forecast a year of monthly incident counts per region from level, trend and seasonality."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tocsin.functions.coercion import or_zero
from tocsin.operators.trends import MONTHS_PER_YEAR, monthly_counts

# Exponential decay factors, per year of age, for the level and trend weights.
_LEVEL_DECAY = 0.3
_TREND_DECAY = 0.5
# The fraction of the recent trend to extrapolate.
_TREND_DAMPING = 1.0
# The seasonal amplitude is shrunk by half at this many incidents.
_SMOOTHING_INCIDENTS = 10
# Monthly counts are capped at this many Poisson standard deviations above their year's median.
_SURGE_THRESHOLD_STDDEVS = 2


def forecast_monthly_incidents(
    documents: DataFrame, year: int = 2023, first_year: int = 1970
) -> DataFrame:
    """Return each region's ``forecast`` and ``actual`` counts for the months of ``year``.

    Trains on ``first_year`` through ``year - 1``. Spikes are clipped because they don't recur.
    The level is an exponentially weighted mean, extrapolated with a damped trend; seasonality is
    a single annual harmonic. Each region is fitted independently on its own monthly counts.
    """

    def forecast_region(history: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((year - first_year, MONTHS_PER_YEAR))
        counts.put(
            history["month"] - first_year * MONTHS_PER_YEAR, history["incidents"]
        )
        medians = np.median(counts, axis=1, keepdims=True)
        counts = np.minimum(
            counts, medians + _SURGE_THRESHOLD_STDDEVS * np.sqrt(medians + 1)
        )

        means = counts.mean(axis=1)
        age = np.arange(len(counts), 0, -1)
        level, level_age = np.average([means, age], axis=1, weights=_LEVEL_DECAY**age)
        slope = (
            np.polyfit(-age, means, 1, w=_TREND_DECAY ** (age / 2))[0]
            if len(age) > 1
            else 0
        )
        level = max(level + _TREND_DAMPING * slope * level_age, 0.0)

        fourier_basis = np.exp(
            2j * np.pi * np.arange(MONTHS_PER_YEAR) / MONTHS_PER_YEAR
        )
        fourier_coef = (
            2 * (counts @ fourier_basis).sum() / (counts.sum() + _SMOOTHING_INCIDENTS)
        )
        seasonality = np.maximum(1 + (fourier_coef * fourier_basis.conj()).real, 0.0)
        return pd.DataFrame(
            {
                "region_txt": history["region_txt"].iloc[0],
                "month": year * MONTHS_PER_YEAR + np.arange(MONTHS_PER_YEAR),
                "forecast": level * seasonality,
            }
        )

    is_training_year = col("iyear").between(first_year, year - 1)
    train_counts = monthly_counts(documents.where(is_training_year), "region_txt")
    actuals = monthly_counts(documents.where(col("iyear") == year), "region_txt")
    forecasts = train_counts.groupBy("region_txt").applyInPandas(
        forecast_region, "region_txt string, month int, forecast double"
    )
    return forecasts.join(actuals, ["region_txt", "month"], "left").select(
        "region_txt",
        (col("month") % MONTHS_PER_YEAR + 1).alias("imonth"),
        "forecast",
        or_zero("incidents").alias("actual"),
    )
