"""Relational building blocks: deduplication, windowed series, signals and backtests."""
