"""Structured Streaming forms of the rollup and de-duplication jobs."""
