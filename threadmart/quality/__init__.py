"""Data quality tests, freshness rules and cross-layer audits."""
