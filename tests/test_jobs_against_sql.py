"""Every job that has a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import pytest

from paisaje.plans import (append, bootstrap, dictionary, documents, history, integrate, price_history, quality, reports,
                           warehouse)
from paisaje.streaming import jobs as streaming
from tests.conftest import assert_same

CASES = [
    (documents.flatten_cost_documents, documents.FLATTENED_DOCUMENTS_SQL),
    (documents.translate_document_names, documents.TRANSLATED_NAMES_SQL),
    (documents.continent_category_medians, documents.CONTINENT_CATEGORY_MEDIANS_SQL),
    (documents.country_cost_summary, documents.COUNTRY_COST_SUMMARY_SQL),
    (documents.big_mac_edition_change, documents.BIG_MAC_EDITIONS_SQL),
    (documents.monthly_cost_trend, documents.MONTHLY_COST_TREND_SQL),
    (documents.document_country_coverage, documents.COVERAGE_SQL),
    (documents.document_price_anomalies, documents.PRICE_ANOMALIES_SQL),
    (documents.dedupe_cost_documents, documents.DEDUPED_DOCUMENTS_SQL),
    (documents.document_quality_report, documents.QUALITY_SQL),
    (documents.export_documents_partitioned, documents.EXPORTED_DOCUMENTS_SQL),
    (dictionary.dictionary_collisions, dictionary.DICTIONARY_COLLISIONS_SQL),
    (dictionary.names_translated_away, dictionary.NAMES_TRANSLATED_AWAY_SQL),
    (dictionary.resolve_alias_chains, dictionary.ALIAS_CHAINS_SQL),
    (quality.check_unique_keys, quality.UNIQUE_KEYS_SQL),
    (quality.check_foreign_keys, quality.FOREIGN_KEYS_SQL),
    (quality.conform_warehouse_types, quality.CONFORM_TYPES_SQL),
    (quality.unmatchable_country_names, quality.UNMATCHABLE_NAMES_SQL),
    (bootstrap.csv_load_ageing, bootstrap.AGEING_BATCH_SQL),
    (bootstrap.csv_load_costs, bootstrap.COST_BATCH_SQL),
    (bootstrap.resolve_cost_batch_ids, bootstrap.RESOLVED_BATCH_IDS_SQL),
    (bootstrap.unmatched_cost_batch_names, bootstrap.UNMATCHED_BATCH_NAMES_SQL),
    (streaming.stream_latest_cost_per_country, streaming.LATEST_COST_SQL),
    (streaming.stream_big_mac_upsert, streaming.BIG_MAC_UPSERT_SQL),
    (streaming.stream_country_doc_counts, streaming.COUNTRY_DOC_COUNTS_SQL),
    (streaming.stream_continent_daily_counts, streaming.CONTINENT_DAILY_COUNTS_SQL),
    (streaming.stream_clean_documents, streaming.CLEAN_DOCUMENTS_SQL),
    (reports.continent_cost_points, reports.CONTINENT_POINTS_SQL),
    (reports.quadrant_counts_report, reports.QUADRANT_COUNTS_SQL),
    (integrate.incomplete_rows_report, integrate.INCOMPLETE_ROWS_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (bootstrap.bootstrap_source, bootstrap.BATCH_REJECTIONS_SQL),
    (reports.analysis_entry, reports.ANALYSIS_SUMMARY_SQL),
    (dictionary.alias_components, dictionary.ALIAS_COMPONENTS_SQL),
    (history.upsert_dimension_stable_keys, history.STABLE_KEYS_SQL),
    (history.dimension_history, history.DIMENSION_HISTORY_SQL),
    (append.append_source_batches, append.APPENDED_RECORDS_SQL),
    (price_history.discrepancy_by_edition, price_history.DISCREPANCIES_SQL),
    (price_history.tourist_price_inflation, price_history.INFLATION_SQL),
    (warehouse.refresh_unified_names, warehouse.UNIFIED_FACT_SQL),
    (integrate.integration_lineage, integrate.LINEAGE_SQL),
    (reports.unbeaten_destinations, reports.UNBEATEN_SQL),
    (dictionary.repair_name_dictionary, dictionary.REPAIRED_DICTIONARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, duck, job, sql):
    assert_same(job(spark, small_dir), duck, sql)


ODD_CASES = CASES + [
    (integrate.integrate_sources, integrate.INTEGRATED_ROWS_SQL),
    (integrate.outer_integrate_by_name, integrate.OUTER_JOIN_BY_NAME_SQL),
    (reports.quadrant_report, reports.QUADRANT_SQL),
    (reports.group_distribution_report, reports.GROUP_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same(job(spark, odd_dir), odd_duck, sql)
