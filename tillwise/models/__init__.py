"""Forecasting, prediction and detection models. Features are aggregated in Spark and models fitted with Spark ML."""
