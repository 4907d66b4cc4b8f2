"""General-purpose operators that take and return DataFrames."""
