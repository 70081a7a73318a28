"""Helpers for building test input rows."""


def day(month: int) -> str:
    """Return the 15th of the given month as an ISO date, where month 1 is January 2020."""
    return f"{2020 + (month - 1) // 12}-{(month - 1) % 12 + 1:02d}-15"


def make_observations(
    month: int, *amounts, product: str | None = "A", at: str | None = "o1"
) -> list[tuple]:
    """Build one price observation per amount; `at` is the outlet ID."""
    return [(product, at, amount, day(month)) for amount in amounts]


def make_product(product_id: str, **columns) -> dict:
    """Build a product catalog row. Unspecified columns are loaded as null."""
    return {"product_id": product_id, **columns}
