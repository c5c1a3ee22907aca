"""Column expressions: payload decoding, display labels and number parsing."""
