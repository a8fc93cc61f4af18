"""Readers and writers of the district tables and their derived snapshots."""
