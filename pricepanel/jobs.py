"""Registry of all jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from pricepanel.plans.loads import (
    archive,
    feed,
    incremental_history,
    incremental_medians,
    revisions,
)
from pricepanel.plans.market import (
    classes,
    panels,
    partner_items,
    series,
    sketches,
    summaries,
    survival,
)
from pricepanel.plans.models import (
    catalogue_models,
    item_matching,
    outlet_models,
    price_levels,
    price_trends,
)
from pricepanel.plans.outlets import comparisons, groups, monitoring
from pricepanel.plans.price_lists import against_market, entries, response_lags
from pricepanel.plans.quality import catalogue, keys, observations
from pricepanel.plans.reports import (
    backtest,
    calendar,
    catalog,
    corrected,
    evolution,
    history,
    impact,
    market_median,
    mart,
    monthly_run,
    picks,
    reconciliation,
    tracing,
)
from pricepanel.plans.tax import flags, prices
from pricepanel.streaming import (
    aggregates,
    current_prices,
    deduplication,
    revision_response,
    sessions,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        calendar.calendar_for_observed_years,
        calendar.daily_arrivals,
        corrected.price_history_corrected,
        corrected.price_evolution_corrected,
        evolution.price_evolution,
        history.price_history,
        impact.report_correction_impact,
        market_median.trailing_market_median,
        monthly_run.monthly_reports_run,
        catalog.report_catalog_publish,
        reconciliation.evolution_stage_reconciliation,
        mart.price_mart_build,
        backtest.carried_price_backtest,
        picks.two_level_price_pick,
        picks.ranked_price_frequencies,
        tracing.competitor_memberships,
        tracing.median_window_months,
        tracing.reported_tax_flags,
        tracing.price_history_unfilled,
        tracing.price_history_origins,
        tracing.price_evolution_staleness,
        archive.observation_archive_refresh,
        feed.price_feed_load,
        incremental_history.price_history_incremental_refresh,
        incremental_medians.trailing_median_incremental_refresh,
        revisions.list_price_upsert,
        revisions.list_price_update_from,
        catalogue.barcode_validation,
        catalogue.product_code_clusters,
        keys.input_key_validation,
        keys.unmatched_reference_audit,
        keys.report_fanout_audit,
        keys.product_source_coverage,
        observations.observation_quarantine,
        observations.price_outliers,
        observations.pack_price_entry_errors,
        classes.drug_class_rollup,
        classes.chained_price_index,
        classes.cheapest_equivalents,
        panels.product_availability_panel,
        panels.standing_price_panel,
        partner_items.partner_item_market_prices,
        series.observation_numbering,
        series.running_price_extremes,
        series.latest_price_per_outlet,
        series.outlet_price_spells,
        survival.price_survival_curves,
        sketches.approx_trailing_median,
        sketches.approx_outlet_reach,
        sketches.approx_dominant_prices,
        summaries.monthly_price_changes,
        summaries.weekly_price_summary,
        summaries.rolling_six_month_quartiles,
        summaries.observation_against_month_median,
        summaries.late_arrival_restatements,
        comparisons.chain_independent_gap,
        comparisons.department_price_parities,
        comparisons.partner_price_benchmark,
        groups.outlet_group_rollup,
        groups.subfamily_price_matrix,
        groups.chain_price_matching,
        groups.rest_of_family_median,
        groups.pick_rule_impact,
        monitoring.outlet_reporting_gaps,
        monitoring.outlet_audit_sample,
        against_market.market_markup_over_list,
        against_market.above_suggested_retail,
        response_lags.list_price_response_lags,
        entries.list_unit_prices,
        entries.list_price_forward_fill,
        entries.list_price_gap_runs,
        entries.laboratory_list_price_moves,
        flags.tax_flag_panel,
        flags.tax_flag_conflicts,
        prices.net_of_tax_observations,
        prices.tax_change_pass_through,
        catalogue_models.tax_flag_prediction,
        catalogue_models.market_price_imputation,
        item_matching.partner_item_matching,
        outlet_models.outlet_segment_prediction,
        outlet_models.outlet_pricing_clusters,
        price_levels.outlet_price_levels,
        price_trends.product_price_trend,
        price_trends.market_price_forecast,
        aggregates.stream_daily_price_summary,
        aggregates.stream_frequency_pick,
        current_prices.stream_cheapest_outlets,
        current_prices.stream_price_jump_alerts,
        deduplication.stream_deduplicated_load,
        revision_response.stream_revision_response,
        sessions.stream_reporting_sessions,
    )
}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
