"""Feature scaling, clustering and classification for DataFrames.

Features are plain numeric columns without nulls, and binary labels are 0/1 or boolean. Fitting scans
the input several times, so pass a materialized DataFrame. A fitted model holds a small set of parameters
and predicts through Column expressions, in both batch and streaming queries.
"""
