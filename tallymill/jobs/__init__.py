"""Idempotent batch jobs. Each validates before writing and overwrites its output."""
