"""Streaming jobs that update tables incrementally as incidents arrive.

Extracts can arrive months late and must still be processed, so no job uses a watermark.
"""
