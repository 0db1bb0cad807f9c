"""Batch jobs that modify a mart. Each is idempotent and safe to rerun after an interruption."""
