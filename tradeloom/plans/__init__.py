"""Batch jobs: each reads its input, applies operators and maintains stored tables."""
