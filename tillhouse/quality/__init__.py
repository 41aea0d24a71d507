"""Data quality: rule suites that feed a quarantine table, and column tests that can stop a run."""
