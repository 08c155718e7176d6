"""Operators: functions from marketplace DataFrames to result DataFrames."""
