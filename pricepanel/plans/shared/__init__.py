"""Business rules shared across jobs."""
