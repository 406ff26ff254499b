"""Readers for the input tables and text files, and writers for job outputs."""
