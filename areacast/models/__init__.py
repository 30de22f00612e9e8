"""Forecasting models. Rows stay on the executors; only sums and fitted parameters are collected."""
