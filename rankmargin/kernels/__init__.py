"""NumPy kernels that operate on a bounded amount of data within a single Spark task."""
