"""MinHash near-duplicate detection, with matches verified against the full shingle sets."""
