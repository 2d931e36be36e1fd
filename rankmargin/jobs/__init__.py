"""End-to-end batch jobs that read input, train or merge, and write results to a directory."""
