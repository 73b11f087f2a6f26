"""Batch jobs that apply the operators to stored tables. Each can be rerun after an interruption."""
