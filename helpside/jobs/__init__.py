"""Batch entry points. Each job reads its input, writes tables and is idempotent."""
