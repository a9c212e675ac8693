"""Integration, warehouse and report jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from paisaje.plans import integrate, reports, warehouse
from tests.conftest import assert_same

CASES = [
    (integrate.integrate_sources, integrate.INTEGRATED_ROWS_SQL),
    (integrate.reconcile_population_job, integrate.RECONCILED_POPULATION_SQL),
    (integrate.outer_integrate_by_name, integrate.OUTER_JOIN_BY_NAME_SQL),
    (integrate.source_conflict_report, integrate.SOURCE_CONFLICTS_SQL),
    (integrate.population_source_gap, integrate.POPULATION_GAP_SQL),
    (warehouse.build_dimension, warehouse.DIMENSION_SQL),
    (warehouse.build_fact, warehouse.FACT_SQL),
    (warehouse.refresh_warehouse, warehouse.FACT_SQL),
    (warehouse.star_cost_extract, warehouse.STAR_EXTRACT_SQL),
    (reports.quadrant_report, reports.QUADRANT_SQL),
    (reports.notable_report, reports.NOTABLE_SQL),
    (reports.group_distribution_report, reports.GROUP_DISTRIBUTION_SQL),
    (reports.top_expensive_countries, reports.TOP_EXPENSIVE_SQL),
    (reports.bigmac_affordability_rank, reports.AFFORDABILITY_SQL),
    (reports.population_weighted_continent_cost, reports.WEIGHTED_COST_SQL),
    (reports.bigmac_cost_regression, reports.REGRESSION_SQL),
    (reports.ageing_cost_correlation, reports.AGEING_CORRELATION_SQL),
    (reports.cost_quartiles_by_ageing_band, reports.AGEING_BAND_SQL),
    (reports.cost_category_share, reports.CATEGORY_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, duck, job, sql):
    assert_same(job(spark, small_dir), duck, sql)
