"""Readers and writers: the given tables, files, catalog, JDBC and message topics."""
