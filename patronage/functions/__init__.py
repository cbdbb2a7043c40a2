"""Scalar helpers: SQL expressions, seeded random draws and tail probabilities."""
