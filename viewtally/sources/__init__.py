"""Readers for the page-view tables and streams."""
