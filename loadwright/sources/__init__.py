"""Readers: the stored table, the export catalog and lines, and CSV exports."""
