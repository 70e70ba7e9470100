"""NumPy routines that run inside Spark tasks, on a batch of rows or on summary statistics."""
