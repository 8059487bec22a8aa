"""Forecasting and scoring models trained on the tables. Each model is published before it is used for scoring."""
