"""Machine learning models trained on the ledger and its file deliveries."""
