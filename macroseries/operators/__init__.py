"""Generic operators on keyed time series, independent of the data lake and of specific jobs."""
