"""Readers and writers at the edges: table folders, files, JDBC and polls."""
