"""Structured Streaming jobs for point-of-sale (POS) order lines landing in an input directory.

Every job is checkpointed and writes its output exactly once, so it can be stopped and restarted
at any time. Late-arriving data is never dropped.
"""
