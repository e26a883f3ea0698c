"""Jobs over the feeds: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

SQL constants beside a job state the same result in plain SQL over tables
registered under their feed names; the test suite runs them in DuckDB as an
independent check of the Spark plans.
"""
