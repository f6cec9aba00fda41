"""Tests that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from starload.analytics import identities, market, pay, reports_sql, sightings, skills
from starload.plans import (
    daily,
    loads_sql,
    on_demand,
    publishing,
    recovery,
    repairs,
    repairs_sql,
    stages,
    stages_sql,
    strict,
)
from starload.quality import (
    checks_sql,
    export,
    feed,
    history,
    losses,
    reconciliation,
    star,
)
from starload.streaming import loads, monitors, outcomes_sql
from tests.helpers import (
    LARGE_CLUSTER_SETTINGS,
    assert_same_rows,
    run_jobs_concurrently,
    run_duckdb_query,
)

SQL_BY_JOB = {
    daily.daily_warehouse_load: loads_sql.FACTS_AFTER_DAILY_LOAD,
    daily.initial_star_load: loads_sql.INITIAL_STAR,
    daily.load_run_audit: loads_sql.STAGE_COUNTS,
    on_demand.changed_export_files: loads_sql.CHANGED_FILES,
    on_demand.file_update_load: loads_sql.FACTS_OF_CHANGED_FILES,
    recovery.resume_stopped_load: loads_sql.RESTART_COUNTS,
    publishing.publish_wide_postings: loads_sql.WIDE_POSTINGS,
    publishing.staged_csv_handoff: loads_sql.STAGED_THROUGH_CSV,
    stages.validate_export: stages_sql.VALIDATED_EXPORT,
    stages.land_search_responses: stages_sql.DESCRIBED_RESPONSES,
    stages.explode_feed_postings: stages_sql.DELIVERED_POSTINGS,
    stages.flatten_documents: stages_sql.FLAT_DOCUMENTS,
    stages.stage_sources: stages_sql.STAGED_TEXT,
    stages.load_staged_table: stages_sql.STAGED_TABLE,
    stages.append_rejects: stages_sql.REJECTS_AFTER_APPEND,
    stages.clean_staged: stages_sql.CLEANED_ROWS,
    stages.load_dimensions: stages_sql.NEW_MEMBERS,
    stages.load_fact_job: stages_sql.NEW_FACTS,
    stages.resolve_company_keys: stages_sql.COMPANY_KEYS,
    strict.strict_delivery_gate: stages_sql.FILE_VALIDATION_RESULTS,
    repairs.restore_lost_members: repairs_sql.RECOVERED_MEMBERS,
    repairs.merge_duplicate_members: repairs_sql.REPOINTED_FACTS,
    repairs.compact_rejects: repairs_sql.DEDUPLICATED_REJECTS,
    repairs.merge_missing_pay: repairs_sql.FILLED_FACTS,
    export.export_column_profile: checks_sql.COLUMN_PROFILE,
    export.reject_reasons_by_week: checks_sql.MISSING_FIELDS_BY_WEEK,
    export.location_shape_audit: checks_sql.NONSTANDARD_LOCATIONS,
    export.arrival_lag_by_week: checks_sql.ARRIVAL_LAGS,
    export.pay_conversion_errors: checks_sql.MISCONVERTED_SALARIES,
    feed.feed_field_census: checks_sql.FIELD_PROFILE,
    history.posting_version_history: checks_sql.POSTING_VERSIONS,
    history.export_version_diff: checks_sql.FILE_VERSION_DIFFS,
    losses.set_aside_by_cause: checks_sql.REJECT_REASONS,
    losses.new_postings_by_file: checks_sql.NEW_POSTINGS_BY_FILE,
    reconciliation.source_reconciliation: checks_sql.ID_OVERLAP,
    reconciliation.reject_resolution: checks_sql.REJECT_OUTCOMES,
    reconciliation.changed_since_load: checks_sql.STALE_FIELDS,
    reconciliation.conflicting_posting_ids: checks_sql.CONFLICTING_IDS,
    star.dangling_fact_keys: checks_sql.ORPHAN_KEYS,
    star.dimension_health: checks_sql.DIMENSION_AUDIT,
    market.salary_by_state_and_board: reports_sql.PAY_BY_STATE_AND_BOARD,
    market.top_employers_by_state: reports_sql.TOP_EMPLOYERS,
    market.weekly_board_trend: reports_sql.WEEKLY_VOLUMES,
    market.posting_cube: reports_sql.POSTING_CUBE,
    market.employer_cohorts: reports_sql.COHORT_RETENTION,
    market.extension_tags_by_state: reports_sql.TAGS_BY_STATE,
    market.board_overlap: reports_sql.SHARED_VACANCIES,
    pay.salary_percentiles_by_title: reports_sql.PAY_BANDS,
    pay.salary_outliers: reports_sql.SALARY_VERDICTS,
    skills.skill_demand_by_month: reports_sql.SKILL_DEMAND,
    skills.skill_pairs: reports_sql.SKILL_LIFTS,
    sightings.posting_lifetimes: reports_sql.LIFETIMES,
    sightings.open_postings_by_day: reports_sql.DAILY_STOCK,
    sightings.estimated_posting_times: reports_sql.POSTING_TIMES,
    identities.rekey_boards_prefix_only: reports_sql.BOARD_KEY_CHANGES,
    loads.stream_export_validation: stages_sql.VALIDATED_EXPORT,
    loads.stream_star_load: outcomes_sql.FACTS_FROM_EXPORT,
    monitors.stream_file_triggers: outcomes_sql.FILE_TRIGGERS,
    monitors.stream_daily_board_counts: outcomes_sql.BOARD_COUNTS,
    monitors.stream_listing_spells: outcomes_sql.LISTING_SPELLS,
    monitors.stream_feed_export_match: outcomes_sql.SOURCE_MATCHES,
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def finished_jobs(request, spark, datasets):
    """Run the selected jobs concurrently and return the dataset path and job futures."""
    data_dir = datasets[request.param]
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    settings = LARGE_CLUSTER_SETTINGS if request.param == "awkward" else {}
    return data_dir, run_jobs_concurrently(spark, selected_jobs, data_dir, settings)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(finished_jobs, job):
    data_dir, futures = finished_jobs
    assert_same_rows(futures[job].result(), run_duckdb_query(data_dir, SQL_BY_JOB[job]))
