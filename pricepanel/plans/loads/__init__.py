"""Idempotent jobs that keep stored tables up to date and can be resumed at any point."""
