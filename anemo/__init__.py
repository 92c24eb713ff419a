"""Spark-native cleaning, statistics and incremental storage of keyed sensor time series."""

from anemo.spec import TURBINES, SeriesSpec

__all__ = ["SeriesSpec", "TURBINES"]
