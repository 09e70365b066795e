"""Model fitting. Spark groups and aggregates the data; NumPy solves only small per-task problems."""
