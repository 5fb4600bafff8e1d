"""Readers and writers: star tables, raw event files, CSV folders and JDBC tables."""
