"""Rating matrix utilities, factorization algorithms, and error metrics."""
