"""Declared schemas and readers/writers for the raw tables and stored outputs."""
