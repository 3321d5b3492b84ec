"""Hourly order demand forecasting for a branch network, on Spark.

Raw orders become gap-free hourly series per branch and service type; a
regression forest trained over all series predicts the next 32 days; weekly
city trends correct the longer horizon; hourly and daily forecasts are
appended to a history table partitioned by run date.
"""

from hourwise.config import ForecastConfig, ForestParams

__all__ = ["ForecastConfig", "ForestParams"]
