"""Whole-table jobs.  Each public job takes ``(spark, base_dir)`` — the folder holding the input
Parquet tables — plus optional parameters, and returns a DataFrame.  ``write_*`` helpers persist
results to folders given as arguments.
"""
