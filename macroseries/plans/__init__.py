"""Batch jobs.

Each module defines reusable functions that operate on DataFrames or a `Lake`, followed by its entry
points. An entry point takes a SparkSession and a directory of input tables, writes any output to a
new lake in the shared working directory, and returns its result. Where the result can be expressed
in SQL, the query is in the `sql` directory next to the module and serves as an independent test.
"""
