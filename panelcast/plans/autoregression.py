"""Per-district ARIMA and seasonal ARIMA forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import autoregression as AR
from panelcast.operators.arima_orders import best_arima
from panelcast.operators.trends import seasonal_trends
from panelcast.plans.readings import strict


def district_arima(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """ARIMA(1,1,0) per district on its monthly means, twelve months ahead."""
    return AR.arima_110(AR.monthly_means(strict(spark, tables_dir)), horizon)


def district_sarima(spark: SparkSession, tables_dir: str, horizon: int = 12,
                    period: int = 12) -> DataFrame:
    """Seasonal ARIMA (1,0,0)x(1,1,0)_12 per district on a gap-free monthly series."""
    series = AR.gap_free_monthly(AR.monthly_means(strict(spark, tables_dir)))
    return AR.sarima_forecast(series, period=period, horizon=horizon)


def best_district_arima(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """The ARIMA or seasonal ARIMA order that fits each district best, and its forecast."""
    return best_arima(AR.monthly_means(strict(spark, tables_dir).filter("rfh >= 0")), horizon)


def district_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether, how fast and how surely each district's rainfall has changed."""
    return seasonal_trends(AR.monthly_means(strict(spark, tables_dir)))
