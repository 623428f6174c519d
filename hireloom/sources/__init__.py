"""Readers and writers for declared tables, resume folders, taxonomies and file exports."""
