"""Readers and writers for declared tables, CSV, GEXF and versioned snapshots."""
