"""Runnable jobs: each function takes a session and a data folder holding the
catalog tables (``<root>/<table>.parquet``), reads what it needs with declared
schemas, and returns the job's result DataFrame with the default parameters.
"""
