"""Lightweight models fitted to window results for parameter tuning and baseline estimation."""
