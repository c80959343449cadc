"""Data quality audits of the raw tables and the cleaning step."""
