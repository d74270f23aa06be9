"""Data quality audits for lake completeness, freshness and business view accuracy."""
