"""Readers for the four inputs and writers for the published tables."""
