"""Table operators: pure functions from DataFrames (and typed parameters) to a DataFrame.

Operators do no I/O and read no clock; time enters only as an argument.
"""
