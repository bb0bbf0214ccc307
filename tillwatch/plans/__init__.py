"""Logical plans shared across jobs: transactions, dimensions and the star schema."""
