"""Models trained on the series: forecasts, market clusters and hidden volatility states."""
