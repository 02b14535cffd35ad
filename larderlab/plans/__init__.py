"""Batch jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``, and randomised jobs take ``seed``. The ``*_sql``
modules hold reference implementations in plain DuckDB SQL, which the tests compare the jobs against.
"""
