"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame and returns all of its rows with additional columns:

* Null text is treated as an empty string, and text is never truncated.
* Duplicate rows are preserved and get identical results.
* Other columns pass through, including nulls. An input column with the same name as an output column is overwritten.
* Empty input produces an empty DataFrame with the usual output schema.
"""
