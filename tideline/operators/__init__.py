"""DataFrame-to-DataFrame operators. None requires an entire key or feed to fit in one task."""
