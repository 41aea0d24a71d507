"""Streaming jobs that update warehouse tables as documents arrive between the daily batch loads."""
