"""Batch reports and jobs, each a function of DataFrames returning a DataFrame."""
