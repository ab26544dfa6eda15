"""Score toxicity by matching clauses against a weighted finite-state grammar."""
