"""Readers and writers: the given tables, landed JSON files and bodies, landing sinks."""
