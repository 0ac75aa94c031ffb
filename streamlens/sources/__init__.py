"""Readers, writers and their working directories."""
