"""Reusable operators built from Spark's own: top-k and ordered neighbours."""
