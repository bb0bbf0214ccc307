"""Fraud detectors that analyze each customer's purchase history."""
