"""Reference SQL query for each job whose result can be expressed in SQL."""

from hireloom.plans import (
    applicants_sql,
    crawl_sql,
    funnel_sql,
    loading_sql,
    openings_sql,
    progress_sql,
    quality_sql,
    retention_sql,
    scoring_sql,
    screening_sql,
    sourcing_sql,
    storage_sql,
)
from hireloom.streaming import crawl_sql as live_crawl_sql
from hireloom.streaming import hiring_sql as live_hiring_sql

STATEMENTS = {
    "load_candidates": loading_sql.LOADED_CANDIDATES,
    "validate_applications": loading_sql.REJECTED_SUBMISSIONS,
    "summarize_candidates": loading_sql.LOADED_CANDIDATES,
    "explode_stage_history": loading_sql.STAGE_HISTORY,
    "append_stage_history": loading_sql.APPENDED_HISTORY,
    "merge_applications": loading_sql.MERGED_CANDIDATES,
    "reload_candidate_exports": loading_sql.RELOADED_CANDIDATES,
    "purge_expired_applicants": retention_sql.RETAINED_CONTACT_DETAILS,
    "refresh_stored_tables": storage_sql.REFRESHED_ROWS_PER_OWNER,
    "inventory_resume_folder": screening_sql.FILE_INVENTORY,
    "table_counts": quality_sql.TABLE_COUNTS,
    "check_constraints": quality_sql.CONSTRAINT_VIOLATIONS,
    "reconcile_stage_history": quality_sql.HISTORY_PROBLEMS,
    "funnel_conversion": funnel_sql.FUNNEL_CONVERSION,
    "time_to_hire": funnel_sql.TIME_TO_HIRE,
    "source_roi": funnel_sql.SOURCE_ROI,
    "stage_bottlenecks": funnel_sql.STAGE_BOTTLENECKS,
    "offer_acceptance": funnel_sql.OFFER_ACCEPTANCE,
    "quality_vs_outcome": funnel_sql.QUALITY_VS_OUTCOME,
    "department_stage_heatmap": funnel_sql.DEPARTMENT_STAGE_HEATMAP,
    "monthly_trend": funnel_sql.MONTHLY_TREND,
    "stage_distribution": funnel_sql.STAGE_DISTRIBUTION,
    "conversion_rate": funnel_sql.CONVERSION_RATE,
    "weighted_time_to_hire": funnel_sql.WEIGHTED_TIME_TO_HIRE,
    "refresh_dashboard_measures": funnel_sql.DASHBOARD_MEASURES,
    "publish_dashboard_tables": funnel_sql.CANDIDATE_OVERVIEW,
    "department_bottlenecks": progress_sql.DEPARTMENT_BOTTLENECKS,
    "step_conversion": progress_sql.STEP_CONVERSION,
    "weekly_stage_snapshot": progress_sql.WEEKLY_STAGE_SNAPSHOT,
    "cohort_hire_curves": progress_sql.COHORT_HIRE_CURVES,
    "stage_wait_survival": progress_sql.STAGE_WAIT_SURVIVAL,
    "stalled_candidates": progress_sql.STALLED_CANDIDATES,
    "expected_hires": progress_sql.EXPECTED_HIRES,
    "adjusted_source_yield": applicants_sql.ADJUSTED_SOURCE_YIELD,
    "fast_track_shortlist": applicants_sql.FAST_TRACK_SHORTLIST,
    "skill_hire_rates": applicants_sql.SKILL_HIRE_RATES,
    "frequent_skill_sets": applicants_sql.FREQUENT_SKILL_SETS,
    "rolling_source_trend": applicants_sql.ROLLING_SOURCE_TREND,
    "repeat_applications": applicants_sql.REPEAT_APPLICATIONS,
    "ingest_developers": crawl_sql.INGEST_SUMMARY,
    "normalize_profiles": crawl_sql.FETCHED_PROFILES,
    "flatten_repo_pages": crawl_sql.LISTING_ITEMS,
    "normalize_repos": crawl_sql.NORMALIZED_REPOS,
    "recent_repos": crawl_sql.RECENT_REPOS,
    "repo_language_shares": crawl_sql.REPO_LANGUAGE_SHARES,
    "upsert_profiles": crawl_sql.UPSERTED_PROFILES,
    "merge_developer_crawl": crawl_sql.REPO_CHANGES,
    "pending_fetches": crawl_sql.PENDING_FETCHES,
    "profile_history": crawl_sql.PROFILE_HISTORY,
    "ingest_and_score_developers": scoring_sql.RANKED_CRAWLED_SCORES,
    "rescore_refetched_developers": scoring_sql.RESCORED_DEVELOPERS,
    "developer_activity": scoring_sql.DEVELOPER_ACTIVITY,
    "language_totals": scoring_sql.LANGUAGE_TOTALS,
    "language_diversity": scoring_sql.LANGUAGE_DIVERSITY,
    "top_developers_by_language": sourcing_sql.TOP_DEVELOPERS_BY_LANGUAGE,
    "skill_supply_by_location": sourcing_sql.SKILL_SUPPLY_BY_LOCATION,
    "extract_contacts": screening_sql.CONTACTS,
    "match_skills": screening_sql.DEFAULT_JOB_MATCHES,
    "screen_resumes": screening_sql.MATCH_RECORDS,
    "screen_resumes_to_json": screening_sql.MATCH_RECORDS,
    "rank_resumes": screening_sql.RESUME_RANKING,
    "match_score_vs_outcome": screening_sql.MATCH_SCORE_VS_OUTCOME,
    "screening_cutoff_curve": screening_sql.SCREENING_CUTOFF_CURVE,
    "candidate_dossier": screening_sql.CANDIDATE_DOSSIER,
    "shortlist_per_job": openings_sql.SHORTLIST_PER_JOB,
    "best_job_per_resume": openings_sql.BEST_JOB_PER_RESUME,
    "skill_gap_report": openings_sql.SKILL_GAP_REPORT,
    "keyword_audit": openings_sql.KEYWORD_AUDIT,
    "stream_department_funnel": live_hiring_sql.DEPARTMENT_FUNNEL,
    "stream_daily_stage_entries": live_hiring_sql.DAILY_STAGE_ENTRIES,
    "stream_stage_moves": live_hiring_sql.STAGE_MOVES,
    "stream_overdue_offers": live_hiring_sql.OVERDUE_OFFERS,
    "stream_source_conversion": live_hiring_sql.SOURCE_CONVERSION,
    "stream_profile_upserts": live_crawl_sql.CURRENT_PROFILES,
    "stream_diversity_scores": live_crawl_sql.DIVERSITY_SCORES,
    "stream_fetch_health": live_crawl_sql.FETCH_HEALTH,
}
