"""Approximate aggregations with known error, based on bounded-size sketches and samples."""
