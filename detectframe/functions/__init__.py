"""Column expressions: image keys, box geometry, activations and decoders."""
