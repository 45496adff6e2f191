"""Readers and writers: landed tables, the post topic, and the signal and example sinks."""
