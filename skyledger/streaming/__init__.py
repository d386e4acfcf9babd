"""Structured Streaming jobs: the producer, the consumer and incrementally maintained tables."""
