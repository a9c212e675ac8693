"""Plan shapes: what Catalyst must do for the jobs to scale."""

from __future__ import annotations

from paisaje.plans import documents, integrate, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_completeness_filter_turns_outer_joins_inner(spark, small_dir):
    plan = _plan(integrate.integrate_sources(spark, small_dir))
    assert "FullOuter" not in plan


def test_core_jobs_run_without_python(spark, small_dir):
    for job in (integrate.integrate_sources, reports.quadrant_report, reports.group_distribution_report,
                documents.country_cost_summary, documents.document_quality_report):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = integrate.integrate_sources(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "costo_bajo_hospedaje" not in plan  # never used, so never read


def test_document_jobs_never_gather_rows_in_one_partition(spark, small_dir):
    from paisaje.plans import approx
    for job in (integrate.integrate_sources, documents.country_cost_summary, documents.continent_category_medians,
                documents.monthly_cost_trend, documents.document_price_anomalies, documents.dedupe_cost_documents,
                documents.document_quality_report, approx.approx_top_document_countries):
        plan = _plan(job(spark, small_dir))
        assert "SinglePartition" not in plan, job.__name__


def test_price_deviations_are_ranked_without_holding_a_group(spark, small_dir):
    # Only the medians of the prices themselves, which have two decimals, may gather a group's distinct values.
    from paisaje.plans.documents import document_price_anomalies

    plan = document_price_anomalies(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile(__dev" not in plan and plan.count("percentile(") <= 2 and "__first" in plan
