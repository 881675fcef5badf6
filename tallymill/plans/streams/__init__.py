"""Streaming jobs that run on a replay of the archived order feed."""
