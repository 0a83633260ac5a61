"""Readers and writers for the visit log, ratings, models and requests."""
