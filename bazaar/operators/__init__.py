"""Marketplace operators: functions from DataFrames to DataFrames."""
