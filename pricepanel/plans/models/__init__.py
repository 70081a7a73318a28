"""Estimation and prediction jobs. All are deterministic for the same inputs."""
