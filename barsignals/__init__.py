"""barsignals: daily price bars, moving-average crossover signals and their upkeep, on Spark.

The library turns landed market data (stored per-symbol bar files, vendor history
downloads, provider candle responses) into one table of open/high/low/close/volume
bars keyed by ``(symbol, ts)``, keeps it current with backfills and upserts, and
derives simple-moving-average crossover signals for every symbol at once.

Every job is a DataFrame-to-DataFrame function; nothing loops over symbols on the
driver.  See ``barsignals.jobs`` for the ready-made jobs that read a folder of
Parquet tables.
"""

from barsignals.config import DEFAULTS

__all__ = ["DEFAULTS"]
