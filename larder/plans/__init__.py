"""The product model and the jobs built on it."""
