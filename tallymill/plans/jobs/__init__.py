"""End-to-end report jobs and daily batch jobs."""
