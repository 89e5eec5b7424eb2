"""The jobs, grouped by domain: reports, dashboard, registers, billing, ledger, leads, routing."""
