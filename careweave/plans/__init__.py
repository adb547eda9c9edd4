"""End-to-end jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet folder per table (``patients.parquet``,
``symptoms.parquet``, ``careplans.parquet``, ``conditions.parquet``,
``scoring_requests.parquet``).
"""
