"""Readers and writers: feed tables, landing folders, delimited files and mart exports."""
