"""Readers and sinks: stored tables, list and anchor text, center-box CSV, image and feature tables."""
