"""Readers and writers: landing raw exports with declared schemas, CSV exchange files."""
