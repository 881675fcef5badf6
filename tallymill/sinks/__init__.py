"""Idempotent writers. Each overwrites its previous output, so failed jobs can be rerun safely."""
