"""shockcast: Spark-native detection of large moves in many FX price series.

The library builds daily features from rate loads (returns, rolling volatility,
chart indicators and a forward-looking shock label), scores news headlines
for sentiment, aligns macro series, derives principal components and market
regimes, stores the result as a long panel, and trains and evaluates a
boosted-tree shock classifier with MLlib.

Every operator is a ``DataFrame -> DataFrame`` function keyed by
``series_id`` so one job handles any number of instruments.
"""

__version__ = "0.1.0"
