"""Resolving and cross-checking the monthly tax flags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from pricepanel.functions.months import year_and_month
from pricepanel.operators.fill import backward_fill, forward_fill
from pricepanel.operators.lookups import all_not_null, join_lookup
from pricepanel.operators.panel import densify_panel, observed_months
from pricepanel.plans.shared.observations import PRODUCT_MONTH_KEY
from pricepanel.plans.shared.tax import resolve_tax_flags, build_tax_lookup_keys
from pricepanel.sources.inputs import Source, scan_tables

# Each source's tax status is a bitmask, so statuses can be combined with bitwise OR.
_TAXED, _EXEMPT = 1, 2
_TAX_STATUS_LABELS = {_TAXED: "taxed", _EXEMPT: "exempt", _TAXED | _EXEMPT: "mixed"}


def tax_flag_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the tax flag and its source for every product and observed month.

    ``flag_source`` is ``barcode``, ``code``, the product's nearest ``earlier`` month, its nearest
    ``later`` month, or ``none``, in that order of precedence.
    """
    tables = scan_tables(spark, source, "products", "tax_flags", "price_obs")
    flags = resolve_tax_flags(tables["tax_flags"], tables["products"]).select(
        *PRODUCT_MONTH_KEY, struct("period", "taxable", "by_barcode").alias("flag")
    )
    months = observed_months(tables["price_obs"], "observed_at")
    panel = densify_panel(tables["products"].select("product_id"), months)
    panel = panel.join(flags, PRODUCT_MONTH_KEY, "left")
    for fill in (forward_fill, backward_fill):
        panel = fill(panel, ["product_id"], ["period"], ["flag"])

    month_offset = col("period") - col("flag.period")
    flag_source = (
        when(col("flag").isNull(), "none")
        .when(month_offset > 0, "earlier")
        .when(month_offset < 0, "later")
        .when(col("flag.by_barcode"), "barcode")
        .otherwise("code")
    )
    return panel.select(
        "product_id",
        *year_and_month(),
        "flag.taxable",
        flag_source.alias("flag_source"),
        F.abs(month_offset).cast("int").alias("months_away"),
    )


def tax_flag_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find product-months with conflicting barcode, product code or partner tax flags.

    Each source is ``taxed``, ``exempt`` or ``mixed``. Partner flags apply to every month.
    """
    tables = scan_tables(
        spark, source, "products", "tax_flags", "partner_codes", "partner_items"
    )
    flags = tables["tax_flags"].filter(all_not_null("year", "month"))
    key_status = flags.groupBy("tax_key", "year", "month").agg(
        _aggregate_flag_bits("taxable").alias("says")
    )
    monthly_status = (
        join_lookup(
            build_tax_lookup_keys(tables["products"]), key_status, ["tax_key"], "inner"
        )
        .filter(all_not_null("says"))
        .groupBy("product_id", "year", "month")
        .agg(
            F.max(when(col("by_barcode"), col("says"))).alias("barcode"),
            F.max(when(~col("by_barcode"), col("says"))).alias("code"),
        )
    )
    item_status = (
        tables["partner_items"]
        .groupBy("partner_code")
        .agg(_aggregate_flag_bits("partner_taxable").alias("says"))
    )
    partner_status = (
        join_lookup(tables["partner_codes"], item_status, ["partner_code"], "inner")
        .groupBy("product_id")
        .agg(bit_or("says").alias("partner"))
    )

    source_cols = ["barcode", "code", "partner"]
    barcode_bits, code_bits, partner_bits = map(zeroifnull, source_cols)
    has_conflict = (
        barcode_bits.bitwiseOR(code_bits).bitwiseOR(partner_bits) == _TAXED | _EXEMPT
    )
    labels = map_from_arrays(
        lit(list(_TAX_STATUS_LABELS)), lit(list(_TAX_STATUS_LABELS.values()))
    )
    conflicts = monthly_status.join(partner_status, "product_id", "left").filter(
        has_conflict
    )
    return conflicts.select(
        "product_id",
        "year",
        "month",
        *[labels[col(name)].alias(f"{name}_verdict") for name in source_cols],
    )


def _aggregate_flag_bits(flag_col: str) -> Column:
    """Aggregate the non-null flags into a tax status bitmask, or null if there are none."""
    return bit_or(when(col(flag_col) == 1, _TAXED).when(col(flag_col) != 1, _EXEMPT))
