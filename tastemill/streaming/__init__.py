"""Streaming jobs.

Every job is called as `job(spark, data_dir, output_dir)`. It reads the Parquet files of one input
table as they arrive, updates tables in the `TableStore` at `output_dir`, and returns the main table
once it has caught up. Rerunning with the same `output_dir` resumes from where it stopped.

Each `*_sql` module defines the final results of the corresponding module's jobs in DuckDB SQL.
"""
