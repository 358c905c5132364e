"""Batch jobs.

Every job is called as `job(spark, data_dir)` and returns its result as a DataFrame. A job that
writes tables also takes `output_dir`, the root of a `TableStore`; if omitted, the tables are
written to a new directory in the cluster's scratch space.

Each `*_sql` module holds DuckDB SQL reference implementations of its sibling module's jobs, which
the tests compare against.
"""
