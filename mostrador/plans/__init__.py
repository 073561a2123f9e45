"""Whole jobs: each reads the tables under a location and runs operators."""
