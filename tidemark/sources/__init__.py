"""Readers and writers: landed bar rows, series feeds, delimited files and catalog tables."""
