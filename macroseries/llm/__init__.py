"""Operators that prepare text for training language models.

Documents are rows with an integer `doc_id` and a `text`. The rules below apply to all operators;
each operator's docstring describes how it handles null and duplicate ids.

- Null text is treated as empty, and text of any length is processed without truncation.
- An empty input table produces an empty result with the usual schema.
- Extra columns do not affect an operator. When they are passed through, any column with the same
  name as an output column is overwritten.
- Intermediate tables are written to the shared directory set by `spark.checkpoint.dir`, so losing
  an executor only requires rerunning its in-flight tasks.
"""
