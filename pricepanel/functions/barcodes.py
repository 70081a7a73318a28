"""Validation of 13-digit product barcodes (GTIN-13)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, when

BARCODE_LENGTH = 13


def barcode_status(barcode: Column) -> Column:
    """Return the first matching status: ``missing``, ``malformed``, ``bad_check`` or ``valid``."""
    weighted_sum = sum(
        (F.ascii(substring(barcode, position + 1, 1)) - ord("0"))
        * (3 if position % 2 else 1)
        for position in range(BARCODE_LENGTH)
    )
    return (
        when(barcode.isNull() | (barcode == ""), "missing")
        .when(~barcode.rlike(rf"\A[0-9]{{{BARCODE_LENGTH}}}\z"), "malformed")
        .when(weighted_sum % 10 != 0, "bad_check")
        .otherwise("valid")
    )
