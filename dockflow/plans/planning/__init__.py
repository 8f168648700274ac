"""Forecasting, region assignment, stop scheduling and end-to-end weekly pipelines."""
