"""DataFrame-in, DataFrame-out operators that work on caller-specified columns."""
