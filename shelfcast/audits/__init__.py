"""Data quality checks that detect bad input before it is loaded into a table.

Each check takes DataFrames, such as the files in a landing directory. ``queries`` runs the checks on the tables
in a data directory.
"""
