"""Readers and writers: corpora, feeds, archives, reports and versioned tables."""
