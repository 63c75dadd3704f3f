"""End-to-end jobs that run against a data directory.

Every job takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Jobs that persist data also take an `output` directory, which defaults to a new
directory under `spark.checkpoint.dir`.

Each module's `<module>_sql` counterpart contains reference queries in plain DuckDB SQL. They
implement the definitions directly, independently of the jobs' algorithms, and the tests compare
the two results.
"""
