"""Column expressions: seeded hashing, binning, impurity algebra and link functions."""
