"""Sinks: append-only outputs, upsert tables and sorted exports."""
