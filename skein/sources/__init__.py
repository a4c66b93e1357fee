"""Readers for the raw inputs of the jobs."""
