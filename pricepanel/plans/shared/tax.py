"""Monthly sales tax flags, keyed by either product barcode or product code."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, when

from pricepanel.functions.months import make_month_index
from pricepanel.operators.buckets import Bucketed
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.measures import Measures, lookup_fallback
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY


def build_tax_lookup_keys(products: DataFrame) -> DataFrame:
    """Unpivot each product's barcode and code into two ``tax_key`` rows, tagged ``by_barcode``."""
    keys = stack(lit(2), col("gtin"), lit(True), col("product_id"), lit(False))
    return products.select("product_id", keys.alias("tax_key", "by_barcode"))


@dataclass(frozen=True)
class FiledFlags:
    """Tax flag lookups per product and ``period``, matched by barcode and by product code."""

    by_barcode: Measures
    by_code: Measures

    @classmethod
    def of(cls, tax_flags: DataFrame, products: DataFrame) -> "FiledFlags":
        """Build both lookups, treating each ``tax_key`` as a barcode and as a product code."""
        return cls(*_map_flags_to_products(filter_valid_flags(tax_flags), products))

    def bucketed(self) -> "FiledFlags":
        """Bucket both lookups so they are shuffled only once for all reports in a run."""
        tables = self.by_barcode, self.by_code
        return FiledFlags(
            *(Bucketed.of(flags, PRODUCT_MONTH_KEY, "filed_flags") for flags in tables)
        )

    def attach(self, panel: DataFrame) -> DataFrame:
        """Add ``taxable`` from the barcode lookup, falling back to the product code if null.

        Duplicate flags fan out the panel rows.
        """
        return lookup_fallback(
            panel, self.by_barcode, self.by_code, PRODUCT_MONTH_KEY, "taxable"
        )


def resolve_tax_flags(
    tax_flags: DataFrame, products: DataFrame, catalogued_only: bool = True
) -> DataFrame:
    """Return one ``taxable`` value per product and flagged ``period``.

    Uses the maximum non-null flag for the barcode, falling back to the product code.
    ``by_barcode`` indicates which key supplied the value.
    """
    flags = filter_valid_flags(tax_flags).filter(all_not_null("taxable"))
    max_flags = flags.groupBy("tax_key", "period").agg(
        F.max("taxable").alias("taxable")
    )
    if catalogued_only:
        matches = join_lookup(
            build_tax_lookup_keys(products), max_flags, ["tax_key"], "inner"
        )
    else:
        by_barcode, by_code = _map_flags_to_products(max_flags, products)
        barcode_matches = by_barcode.withColumn("by_barcode", lit(True))
        matches = barcode_matches.unionByName(by_code, allowMissingColumns=True)
    barcode_flag = F.max(when(col("by_barcode"), col("taxable")))
    return matches.groupBy("product_id", "period").agg(
        coalesce(barcode_flag, F.max("taxable")).alias("taxable"),
        barcode_flag.isNotNull().alias("by_barcode"),
    )


def filter_valid_flags(tax_flags: DataFrame) -> DataFrame:
    """Derive ``period`` and keep the flags with a non-null key and a valid month."""
    flags = tax_flags.select("tax_key", make_month_index().alias("period"), "taxable")
    return flags.filter(all_not_null("tax_key", "period"))


def _map_flags_to_products(
    flags: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map ``tax_key`` to ``product_id``, once as a barcode and once as a product code."""
    barcodes = products.select("product_id", col("gtin").alias("tax_key"))
    by_barcode = join_lookup(flags, barcodes, ["tax_key"], "inner").drop("tax_key")
    return by_barcode, flags.withColumnRenamed("tax_key", "product_id")
