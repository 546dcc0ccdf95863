"""DataFrame-to-DataFrame trip transformations: conform, validate, deduplicate, label, aggregate, check."""
