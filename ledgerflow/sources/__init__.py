"""Typed scans of the domain tables and of the landed request log."""
