"""Data profiling: columns, distributions, cadence and calendar periods."""
