"""Intraday tick data. Unlike the daily series, the row count per market is unbounded."""
