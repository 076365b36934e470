"""Data quality checks with PASS, WARN and FAIL statuses, and audits for diagnosing issues."""
