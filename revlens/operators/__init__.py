"""DataFrame -> DataFrame steps: normalising, phrase extraction, counting and ranking, dedupe,
replication, row numbering, sketches, graph algorithms and the similarity join."""
