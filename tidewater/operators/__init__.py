"""DataFrame-to-DataFrame operators and the writes they drive."""
