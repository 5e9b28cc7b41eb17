"""Readers and writers at the edges: the fact store, the landing area, CSV and JDBC."""
