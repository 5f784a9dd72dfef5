"""Column-level building blocks: window assigners, mergeable aggregates and time arithmetic."""
