"""Scheduled jobs and standard runs over a folder of warehouse tables."""
