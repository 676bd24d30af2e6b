"""Readers for the app's tables and writers for job output, all with explicit schemas."""
