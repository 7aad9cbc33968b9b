"""Batch jobs and reports, organized by election stage.

Each module first defines its logic in terms of DataFrames and locations, followed by the named queries. These take
``(spark, data_dir)``, run that logic on a data directory or ``catalog:<namespace>``, and write any output to a new
path in the shared directory. Queries that can be expressed in SQL have an equivalent ``<query>.sql`` next to the module.
"""
