"""Staging models, marts and analytical queries over the raw tables.

Each model is a function from DataFrames to a DataFrame; the ``run_*``
functions take a session and the folder of landed raw tables.
"""
