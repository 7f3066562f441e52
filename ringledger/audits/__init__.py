"""Data quality audits: feed completeness, record validity and cross-feed reconciliation."""
