"""Audits, statements, what-if cost analyses and models built on trip and settlement data."""
