"""Read-only analyses for financial controllers and pipeline operators."""
