"""DataFrame transformations for profiling, sampling, correlation, evaluation and search."""
