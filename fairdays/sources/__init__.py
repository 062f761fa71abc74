"""Readers for landing zone inputs, and readers and writers for warehouse tables."""
