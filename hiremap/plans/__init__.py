"""Composed table operators: staging, enrichment, dashboard marts, costs and checks."""
