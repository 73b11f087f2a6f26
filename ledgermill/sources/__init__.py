"""Readers for export files and input tables, and storage for output tables."""
