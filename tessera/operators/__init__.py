"""DataFrame transformations: chunking, smoothing, weighting, encoding, search, loads."""
