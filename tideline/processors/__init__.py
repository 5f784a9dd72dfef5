"""Built-in per-key processors, each able to distribute a hot key across tasks."""
