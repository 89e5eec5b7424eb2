"""Reusable DataFrame operators: distributed ranking and gap-free numbering, keyed change sets."""
