"""Readers and writers: text files, the raw-line tables and job state."""
