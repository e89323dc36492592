"""Economic and risk analysis jobs for the time series."""
