"""Predefined queries over a folder of Parquet tables. Each takes ``(spark, data_dir)``.

Queries that write results return the written data. They write to the ``output`` folder, or to a
scratch folder if none is given.

Where SQL can express it, a query is accompanied by an equivalent DuckDB statement over views named
after the tables. This reference SQL shares no code with the query, and the tests compare the two.
"""
