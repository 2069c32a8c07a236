"""Readers and writers for files, databases and versioned table stores."""
