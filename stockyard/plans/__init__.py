"""Business jobs and reports."""
