"""Jobs for the raw CSV files delivered by branches. Each delivery is a set of ten files."""
