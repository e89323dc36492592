"""Silver layer: typed, validated and up-to-date data with one value per series and date."""
