"""End-to-end jobs. Each takes paths, writes its output files and returns its main result.

A job's ``label`` parameter names the target column. It defaults to the first column whose name contains
"churn", falling back to the last column.
"""
