"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and an output directory, starts a query, and returns the query with
its target table. By default the query processes all available data and stops; setting `every` keeps it
running at that trigger interval. Restarting with the same directory resumes from the checkpoint.
"""
