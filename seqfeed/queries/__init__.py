"""Predefined queries that run with the default settings over a folder of tables.

Each query is a function of ``(spark, data_dir)``, where the folder holds the tables defined in
``seqfeed.sources.tables``. Where a result can be expressed in SQL, a constant next to the function
holds a simple DuckDB reference query, and the tests compare the two.
"""
