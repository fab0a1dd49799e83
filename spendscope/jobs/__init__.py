"""Batch jobs. Each publishes its tables atomically and is safe to rerun after an interruption."""
