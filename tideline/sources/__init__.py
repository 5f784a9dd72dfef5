"""Event sources: declared tables, arbitrary timestamped tables, raw messages and a generator."""
