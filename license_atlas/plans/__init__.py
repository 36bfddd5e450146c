"""Jobs that compose operators to overwrite, append to and report on tables."""
