"""DataFrame-to-DataFrame operators: shaping, scoring, merging, searching,
key checks and the relevance model."""
