"""Readers of the raw tables and sinks of the standard result files."""
