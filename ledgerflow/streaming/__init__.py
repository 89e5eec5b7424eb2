"""Structured Streaming jobs: continuous lead intake, SLA breaches, balance postings, lead routing."""
