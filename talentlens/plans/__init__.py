"""End-to-end jobs over a tables folder.

Each public job takes ``(spark, tables_dir)`` and returns a lazy DataFrame, or
runs a write and returns what it wrote. Reference SQL beside a job states the
same result in plain SQL over the raw tables, and the tests compare the two.
"""
