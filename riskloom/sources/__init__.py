"""Declared schemas, readers and writers of the business tables."""
