"""Column expressions shared by the jobs: viewer scope, null defaults, formats."""
