"""Jobs and reports over a folder of trip tables.

Functions named after a report take ``(spark, tables_dir)`` and return a
lazy DataFrame over the Parquet tables ``trip_records``,
``trip_records_legacy`` and ``taxi_zones`` found in ``tables_dir``. Their
``*_SQL`` constants state the same result in DuckDB SQL over those tables,
registered as views under their names; the test suite compares the two.
"""
