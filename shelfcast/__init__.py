"""shelfcast: daily store-by-item demand forecasting as Spark DataFrame jobs.

The package turns raw nightly loads (sales, prices, purchases, weather, plans,
promotions and dimension snapshots) into a clean daily panel, derives lag,
rolling-window and hierarchical features, finds and fills gaps, matches similar
days with nearest-neighbour search, and trains and scores recursive and direct
multi-day forecasts.  Every operator is a ``DataFrame -> DataFrame`` function.
"""

from shelfcast.config import RunConfig

__all__ = ["RunConfig"]
