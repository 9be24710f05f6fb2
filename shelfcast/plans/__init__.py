"""Batch jobs that read landed files or DataFrames and keep stored tables up to date.

Each job takes its input, folders and tables as arguments. ``queries`` runs the jobs on the tables in a data folder.
"""
