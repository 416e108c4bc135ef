"""Readers for the feed, the boundary table and the exported artefacts."""
