"""Load control over arriving file events, in batch and as a stream."""
