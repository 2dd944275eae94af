"""Source data quality checks, and audits of row loss and fan-out in the report joins."""
