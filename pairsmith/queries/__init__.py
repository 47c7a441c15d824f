"""All jobs and reports, exposed as functions that take a SparkSession and a folder of input tables.

Jobs write to the shared scratch folder and replay model responses from the call log. Where a result can be expressed
in SQL, a constant next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""
