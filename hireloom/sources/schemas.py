"""Explicit schemas for every table the jobs read or write. Schema inference is never used."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema as Spark DDL, and expected unique key columns."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


_APPLICANT_DDL = (
    "id bigint, name string, email string, phone string, department string, role string, "
    "location string, source string, experience_years int"
)

APPLICATIONS = Table(
    "applications",
    f"submission_id bigint, {_APPLICANT_DDL}, skills array<string>, quality_score int, "
    "stage_dates array<date>, submitted_at timestamp_ntz",
    key=("submission_id",),
)
REJECTED_APPLICATIONS = Table(
    "rejected_applications",
    f"{APPLICATIONS.ddl}, reasons array<string>",
    key=("submission_id",),
)
CANDIDATES = Table(
    "candidates",
    f"{_APPLICANT_DDL}, skills string, quality_score int, current_stage string, applied_date date, "
    "last_stage_date date, time_in_pipeline_days int",
    key=("id",),
)
STAGE_TRANSITIONS = Table(
    "stage_transitions",
    "id bigint, candidate_id bigint, stage_name string, stage_order int, entered_date date, "
    "recorded_at timestamp_ntz",
    key=("candidate_id", "stage_order"),
)
LOAD_REPORT = Table("load_report", "kind string, name string, row_count bigint")
PURGE_REPORT = Table(
    "purge_report",
    "cutoff date, erased_candidates bigint, deleted_resumes bigint, remaining_paths array<string>",
)
LEFTOVERS = Table(
    "leftovers",
    "table_name string, kind string, path string, files bigint, bytes bigint, is_removed boolean",
)
EXPIRY_REPORT = Table(
    "expiry_report",
    "table_name string, files_removed bigint, bytes_removed bigint, remaining_paths array<string>",
    key=("table_name",),
)
MALFORMED_RECORDS = Table("malformed_records", "file_format string, record string")
DASHBOARD_MEASURES = Table(
    "dashboard_measures",
    "department string, source string, location string, month string, candidates bigint, "
    "conversion_rate double, weighted_tth double",
)

_RESPONSE_DDL = "status int, payload string, fetched_at timestamp_ntz"

PROFILE_PAYLOADS = Table(
    "profile_payloads", f"fetch_id bigint, username string, {_RESPONSE_DDL}"
)
REPO_PAGES = Table(
    "repo_pages", f"fetch_id bigint, username string, page int, {_RESPONSE_DDL}"
)
LANGUAGE_PAYLOADS = Table(
    "language_payloads",
    f"fetch_id bigint, username string, repo_name string, {_RESPONSE_DDL}",
)
RESPONSE_TABLES = (PROFILE_PAYLOADS, REPO_PAGES, LANGUAGE_PAYLOADS)

GITHUB_PROFILES = Table(
    "github_profiles",
    "username string, name string, bio string, public_repos bigint, followers bigint, "
    "following bigint, created_at string, location string, company string",
    key=("username",),
)
GITHUB_REPOS = Table(
    "github_repos",
    "id bigint, username string, repo_name string, description string, language string, "
    "stars bigint, forks bigint, open_issues bigint, size_kb bigint, created_at string, "
    "updated_at string, pushed_at string",
    key=("username", "repo_name"),
)
GITHUB_LANGUAGES = Table(
    "github_languages",
    "id bigint, username string, repo_name string, language string, bytes bigint, "
    "percentage double",
    key=("username", "repo_name", "language"),
)
DEVELOPER_TABLES = (GITHUB_PROFILES, GITHUB_REPOS, GITHUB_LANGUAGES)

SOURCED_DEVELOPERS = Table(
    "sourced_developers",
    "username string, name string, location string, languages array<string>, email string, "
    "sourced_at timestamp_ntz",
    key=("username",),
)
GITHUB_SCORES = Table(
    "github_scores",
    "username string, activity_score int, diversity_score int, overall_score int, "
    "computed_at timestamp_ntz",
    key=("username",),
)
SKIPPED_USERNAMES = Table("skipped_usernames", "username string, last_status int")
PENDING_FETCHES = Table(
    "pending_fetches", "username string, kind string, target string"
)

RESUME_FILES = Table(
    "resume_files", "path string, content binary, modified_at timestamp_ntz"
)
RESUMES = Table(
    "resumes", "file string, text string, error string, received_at timestamp_ntz"
)
RESUME_INVENTORY = Table(
    "resume_inventory",
    "path string, folder string, size_bytes bigint, status string, copies bigint, "
    "first_path string",
    key=("path",),
)
INVENTORY_REPORT = Table(
    "inventory_report",
    "status string, files bigint, bytes bigint, surplus_files bigint, surplus_bytes bigint",
    key=("status",),
)
TALENT_POOL_RESUMES = Table("talent_pool_resumes", RESUMES.ddl)
SKILL_TAXONOMY = Table(
    "skill_taxonomy",
    "skill_id bigint, job string, category string, skill string, weight int, "
    "keywords array<string>",
)
