"""The jobs, as functions from DataFrames to DataFrames.

Each module groups one family of reports; none of them reads or writes files.
"""
