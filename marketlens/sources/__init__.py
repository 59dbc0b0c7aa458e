"""Schemas, readers, writers and catalog registration."""
