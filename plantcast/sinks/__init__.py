"""Writers that publish forecasts as CSV outputs and warehouse tables."""
