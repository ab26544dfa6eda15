"""Readers for stored tables, CSV extracts and workbooks, all with explicit schemas."""
