"""Whole jobs over a data folder: each function takes ``(spark, data_dir)``.

A data folder holds the input tables as ``<name>.parquet``.  Jobs that write
reports, lookups or stores put them under :func:`adlens.settings.output_dir`
unless a location is passed.
"""
