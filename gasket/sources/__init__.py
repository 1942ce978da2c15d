"""Readers and writers: landing feeds, versioned tables, extracts and JSON."""
