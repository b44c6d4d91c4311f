"""End-to-end jobs.  Each takes a Spark session and a data folder holding the
course tables as Parquet, and returns its result as a DataFrame; jobs that
publish tables write them under the shared checkpoint folder first."""
