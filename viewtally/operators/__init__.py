"""DataFrame-to-DataFrame operators: rollups, de-duplication, records, watermarks."""
