"""Readers for CSV exports, the JSON feed, warehouse tables and published forecasts."""
