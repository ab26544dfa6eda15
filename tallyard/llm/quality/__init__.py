"""Document quality filters: heuristic rules with an n-gram model, and co-trained classifiers."""
