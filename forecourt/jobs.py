"""Registry of the jobs that can be run on a directory of tables, keyed by name.

A job takes a session, the input directory and any options, and returns a DataFrame. Jobs that
write data have an `output_dir` option.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.learning import (
    forecasts,
    market_share,
    price_index,
    prices,
    recommendations,
    repeat_purchases,
    segments,
)
from forecourt.plans import (
    corrections,
    deliveries,
    dimensions,
    exports,
    facts,
    housekeeping,
    inserts,
    landing,
    normalize,
    recovery,
    repairs,
    standardize,
    verification,
    workflows,
)
from forecourt.quality import (
    audits,
    checks,
    identity,
    lookups,
    profiles,
    schema_proposal,
    usage,
)
from forecourt.reports import (
    brands,
    customers,
    descriptions,
    flat,
    listings,
    normalized,
    sketches,
    totals,
)
from forecourt.sources import catalog
from forecourt.streaming import loads as stream_loads
from forecourt.streaming import reports as stream_reports
from forecourt.streaming import workflows as stream_workflows

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Standard reports": (
        flat.raw_electric_share,
        flat.raw_brand_year_avg_price,
        flat.raw_monthly_avg_price,
        flat.raw_customer_cars,
        flat.raw_country_price_range,
        flat.raw_usa_count,
        normalized.electric_share,
        normalized.brand_year_avg_price,
        normalized.monthly_avg_price,
        normalized.customer_cars,
        normalized.country_price_range,
        normalized.usa_customer_count,
    ),
    "Analyses": (
        brands.revenue_rollup,
        brands.discount_cost,
        brands.top_models,
        brands.brand_monthly_trend,
        brands.electric_sales_share,
        brands.color_mix,
        customers.customer_purchase_history,
        customers.brand_switching,
        customers.cohort_retention,
        customers.sales_by_dial_code,
        customers.customer_car_pages,
        sketches.approx_buyers_by_brand_year,
        sketches.approx_list_price_quantiles,
        sketches.approx_frequent_values,
    ),
    "Checks": (
        checks.check_not_null,
        checks.check_primary_key,
        checks.check_unique,
        checks.check_foreign_key,
        checks.check_range,
        checks.check_column_types,
        checks.check_max_length,
    ),
    "Audits": (
        recovery.set_aside_summary,
        lookups.unmatched_sales,
        lookups.missing_lookup_values,
        lookups.reconcile_brand_year,
        verification.verify_normalization,
        audits.phone_name_conflicts,
        audits.model_consumption_conflicts,
        audits.brand_origin_audit,
        audits.price_outliers,
        usage.unused_dimension_rows,
        profiles.profile_raw_columns,
        profiles.functional_dependencies,
        schema_proposal.propose_normalized_schema,
        identity.buyer_identity_groups,
        identity.match_customers_fuzzy,
    ),
    "Landing": (
        landing.load_raw_sales,
        landing.load_raw_batches_atomic,
        deliveries.resend_refused_batches,
        landing.import_text_sales,
        landing.load_raw_sales_from_csv,
        landing.archive_feed,
        landing.snapshot_landing_table,
    ),
    "Normalizing": (
        normalize.normalize_warehouse,
        normalize.load_warehouse_increment,
        deliveries.load_deliveries_strict,
        normalize.backfill_unmatched_sales,
        recovery.recover_unmatched_sales,
        normalize.resume_interrupted_load,
        dimensions.seed_warehouse,
        dimensions.load_countries,
        dimensions.load_colors,
        dimensions.load_brands,
        dimensions.load_brands_strict,
        dimensions.load_customers,
        dimensions.load_car_models,
        dimensions.load_feed_customers,
        dimensions.load_feed_models,
        facts.load_sales,
        inserts.insert_named_columns,
        facts.assign_surrogate_keys,
    ),
    "Workflows": (
        workflows.run_flat_reporting,
        workflows.run_warehouse_reporting,
        catalog.create_tables,
        stream_workflows.keep_catalog_current,
        catalog.scan_landing_table,
    ),
    "Corrections and repairs": (
        corrections.upsert_sale_corrections,
        corrections.refresh_brand_year_summary,
        facts.rewrite_sales_year,
        repairs.remove_repeated_facts,
        repairs.merge_duplicate_customers,
        repairs.repair_model_names,
        standardize.standardize_car_descriptions,
        housekeeping.compact_tables,
    ),
    "Streams": (
        stream_loads.stream_land_sales,
        stream_loads.stream_normalize_sales,
        stream_reports.stream_brand_year_avg_price,
        stream_reports.stream_monthly_close,
        stream_reports.stream_country_price_range,
        stream_reports.stream_customer_totals,
        stream_reports.stream_feed_quality,
    ),
    "Models": (
        prices.predict_sale_price,
        price_index.mix_adjusted_price_index,
        market_share.brand_long_run_share,
        repeat_purchases.predict_repeat_purchase,
        recommendations.recommend_models,
        segments.segment_customers,
        forecasts.forecast_brand_sales,
    ),
    "Car descriptions": (
        descriptions.split_auto,
        descriptions.sale_brands,
        descriptions.sale_models,
        descriptions.sale_colors,
        descriptions.sales_by_car_in_sql,
        descriptions.sale_brand_ids,
        descriptions.sale_model_ids,
        descriptions.model_variants,
        descriptions.description_lengths,
    ),
    "Exports and listings": (
        exports.combined_sales_ledger,
        exports.flatten_warehouse,
        exports.customer_name_history,
        listings.anonymous_sales,
        listings.fuel_sales_without_origin,
        listings.deep_discounts,
        listings.sales_by_phone_pattern,
        listings.facts_in_color,
        listings.facts_with_buyers,
        listings.sales_register,
        listings.completed_origins,
        listings.origin_labels,
        listings.list_prices,
        listings.discount_amounts,
        listings.payments,
        listings.contacts,
        listings.padded_names,
        listings.customer_name_parts,
    ),
    "Totals": (
        totals.count_sales,
        totals.count_buyers,
        totals.electric_buyers,
        totals.electric_per_fuel_sale,
        totals.revenue_by_origin,
        totals.revenue_by_month,
        totals.revenue_by_color_and_year,
        totals.revenue_by_area_code,
        totals.customer_avg_price,
        totals.model_price_range,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
