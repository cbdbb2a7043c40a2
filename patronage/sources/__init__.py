"""Readers for input tables and incoming files, and writers for job outputs."""
