"""Streaming jobs. Each call processes the input added since the last run and returns its table.

Input may arrive days late and must never be dropped, so there are no watermarks. Instead, every
job produces the same result regardless of arrival order or how the input is split across runs, and
replaying a micro-batch after a crash is idempotent.
"""
