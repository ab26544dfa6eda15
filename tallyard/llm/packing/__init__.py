"""Tokenise documents and pack them into training sequences with minimal padding."""
