"""Readers, message topics and versioned storage. Every location is a Hadoop URI."""
