"""Shared utilities for the text operators."""
