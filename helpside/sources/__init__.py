"""Readers for the raw inputs and the tables that jobs write."""
