"""Detect and redact PII using fixed rules and context patterns bootstrapped from their matches."""
