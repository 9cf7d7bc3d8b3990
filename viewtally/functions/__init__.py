"""Column expressions: windows, salting, payload codecs and Bloom bit positions."""
