"""Incremental jobs over arriving log files, restartable from a checkpoint."""
