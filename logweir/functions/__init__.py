"""Column-level building blocks: decoders, parsers and codecs."""
