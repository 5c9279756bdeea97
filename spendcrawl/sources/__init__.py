"""Readers of raw files and writers of raw, staged and mart tables."""
