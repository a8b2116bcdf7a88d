"""Planning queries: read-only query acceptance, estimates, boundaries, skew."""
