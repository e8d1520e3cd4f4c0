"""Training, scoring, forecasting and evaluation of the demand models."""
