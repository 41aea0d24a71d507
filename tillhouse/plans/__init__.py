"""Orchestration of the daily ingestion, transform and merge jobs."""
