"""Readers for the queue, the definition history, failure logs and old files."""
