"""Reports on data quality, series selection, demand and published forecasts."""
