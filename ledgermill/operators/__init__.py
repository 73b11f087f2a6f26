"""DataFrame transformations: the cleaning rules, the gold models and skew-safe building blocks."""
