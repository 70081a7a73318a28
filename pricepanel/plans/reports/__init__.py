"""The date dimension, the two monthly price reports, and their intermediate transformations."""
