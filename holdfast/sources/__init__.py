"""Readers and writers for tables, raw exports, reports, splits and models."""
