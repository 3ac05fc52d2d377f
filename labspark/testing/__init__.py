"""Helpers for checking query results against reference SQL."""
