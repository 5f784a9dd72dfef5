"""End-to-end windowed queries: definitions, configuration and batch-by-batch execution."""
