"""Streaming jobs: micro-batch sinks, windowed statistics and the store writer."""
