"""DuckDB reference queries for the crawl jobs."""

_NEWEST_FIRST = "ORDER BY fetched_at DESC, fetch_id DESC"


def valid_responses(table: str) -> str:
    return f"""
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL)::JSON AS body
    FROM {table} WHERE json_valid(payload)
    """


def latest_responses(table: str, partition_by: str) -> str:
    return f"""
    SELECT * FROM ({valid_responses(table)})
    QUALIFY row_number() OVER (PARTITION BY {partition_by} {_NEWEST_FIRST}) = 1
    """


def _count(json_col: str, field: str) -> str:
    return f"if(json_exists({json_col}, '$.{field}'), ({json_col} ->> '{field}')::BIGINT, 0)"


_PROFILE_RESPONSES = f"""
SELECT body ->> 'login' AS username, body ->> 'name' AS name, body ->> 'bio' AS bio,
       {_count("body", "public_repos")} AS public_repos, {_count("body", "followers")} AS followers,
       {_count("body", "following")} AS following, body ->> 'created_at' AS created_at,
       body ->> 'location' AS location, body ->> 'company' AS company,
       fetched_at, fetch_id, response.username AS requested
FROM ({valid_responses("profile_payloads")}) response WHERE (body ->> 'login') IS NOT NULL
"""

LATEST_PROFILES = f"""
SELECT * FROM ({_PROFILE_RESPONSES})
QUALIFY row_number() OVER (PARTITION BY username {_NEWEST_FIRST}) = 1
"""

FETCHED_PROFILES = (
    f"SELECT * EXCLUDE (fetched_at, fetch_id, requested) FROM ({LATEST_PROFILES})"
)

UPSERTED_PROFILES = f"""
WITH fetched AS ({FETCHED_PROFILES})
FROM fetched UNION ALL FROM github_profiles ANTI JOIN fetched USING (username)
"""

_PAGES = latest_responses("repo_pages", "username, page")

_LISTED_ITEMS = f"""
WITH pages AS ({_PAGES})
SELECT username, page, unnest(body::JSON[]) AS item, generate_subscripts(body::JSON[], 1) AS place
FROM pages this
WHERE page BETWEEN 1 AND 3 AND page - 1 = (
    SELECT count(*) FROM pages earlier
    WHERE earlier.username = this.username AND earlier.page BETWEEN 1 AND this.page - 1
      AND json_array_length(earlier.body) >= 100)
"""

_POSITION = "(row_number() OVER (PARTITION BY username ORDER BY page, place))::INT"

LISTING_ITEMS = f"""
SELECT username, {_POSITION} AS position, item ->> 'name' AS name,
       (item ->> 'fork')::BOOLEAN AS fork, item ->> 'updated_at' AS updated_at
FROM ({_LISTED_ITEMS})
"""

NORMALIZED_REPOS = f"""
SELECT username, {_POSITION} AS position, item ->> 'name' AS repo_name,
       left(coalesce(item ->> 'description', ''), 200) AS description,
       item ->> 'language' AS language, {_count("item", "stargazers_count")} AS stars,
       {_count("item", "forks_count")} AS forks,
       {_count("item", "open_issues_count")} AS open_issues, {_count("item", "size")} AS size_kb,
       item ->> 'created_at' AS created_at, item ->> 'updated_at' AS updated_at,
       item ->> 'pushed_at' AS pushed_at, {_POSITION} <= 10 AS is_recent
FROM ({_LISTED_ITEMS})
WHERE (item ->> 'name') IS NOT NULL AND (item ->> 'fork') IS DISTINCT FROM 'true'
"""

RECENT_REPOS = f"""
SELECT username, position, repo_name, language, updated_at FROM ({NORMALIZED_REPOS}) WHERE is_recent
"""

REPO_LANGUAGE_SHARES = f"""
SELECT username, repo_name, entry.key AS language, entry.value AS bytes,
       printf('%.1f', entry.value::DOUBLE * 100 / greatest(total, 1)::DOUBLE)::DOUBLE AS percentage
FROM (SELECT username, repo_name, unnest(map_entries(body::MAP(VARCHAR, BIGINT))) AS entry,
             list_sum(map_values(body::MAP(VARCHAR, BIGINT))) AS total
      FROM ({latest_responses("language_payloads", "username, repo_name")}))
"""

INGESTED_TABLES = f"""
new_profiles AS ({LATEST_PROFILES}),
new_repos AS (
    SELECT p.username, p.requested, r.* EXCLUDE (username)
    FROM new_profiles p JOIN ({NORMALIZED_REPOS}) r ON r.username = p.requested
), new_languages AS (
    SELECT r.username, s.* EXCLUDE (username)
    FROM new_repos r JOIN ({REPO_LANGUAGE_SHARES}) s
      ON s.username = r.requested AND s.repo_name = r.repo_name
    WHERE r.is_recent
)
"""

INGEST_SUMMARY = f"""
WITH {INGESTED_TABLES}
SELECT username, public_repos, followers,
       (SELECT count(*) FROM new_repos r WHERE r.username = p.username) AS repos_saved,
       (SELECT count(*) FROM new_languages l WHERE l.username = p.username) AS language_entries
FROM new_profiles p
"""

REPO_CHANGES = f"""
WITH {INGESTED_TABLES}, logins AS (SELECT username FROM new_profiles),
sides AS (
    SELECT username, repo_name, stars, true AS was, username NOT IN (FROM logins) AS stays
    FROM github_repos
    UNION ALL SELECT username, repo_name, stars, false, true FROM new_repos
), code AS (
    SELECT username, repo_name, bytes FROM github_languages ANTI JOIN logins USING (username)
    UNION ALL SELECT username, repo_name, bytes FROM new_languages
)
SELECT username, repo_name,
       CASE WHEN username NOT IN (FROM logins) THEN 'kept' WHEN NOT bool_or(was) THEN 'added'
            WHEN NOT bool_or(stays) THEN 'removed' ELSE 'replaced' END AS action,
       count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
       max(stars) FILTER (was) AS stars_before, max(stars) FILTER (stays) AS stars_after,
       (SELECT coalesce(sum(bytes), 0)::BIGINT FROM code
        WHERE code.username = sides.username AND code.repo_name = sides.repo_name) AS language_bytes
FROM sides GROUP BY username, repo_name
"""

_IS_TERMINAL_RESPONSE = "status = 404 OR json_valid(payload)"

PENDING_FETCHES = f"""
WITH known AS (
    SELECT username FROM ({latest_responses("profile_payloads", "username")})
    WHERE (body ->> 'login') IS NOT NULL
), full_pages AS (
    SELECT username, list(page) AS numbers FROM ({_PAGES}) SEMI JOIN known USING (username)
    WHERE json_array_length(body) >= 100 GROUP BY 1
), needed AS (
    SELECT username, 'profile' AS kind, '' AS target FROM profile_payloads
    UNION SELECT username, 'page', '1' FROM known
    UNION SELECT username, 'page', '2' FROM full_pages WHERE list_has_all(numbers, [1])
    UNION SELECT username, 'page', '3' FROM full_pages WHERE list_has_all(numbers, [1, 2])
    UNION SELECT username, 'languages', repo_name FROM ({RECENT_REPOS}) JOIN known USING (username)
), answered AS (
    SELECT username, 'profile', '' FROM profile_payloads WHERE {_IS_TERMINAL_RESPONSE}
    UNION SELECT username, 'page', page::VARCHAR FROM repo_pages WHERE {_IS_TERMINAL_RESPONSE}
    UNION SELECT username, 'languages', repo_name FROM language_payloads WHERE {_IS_TERMINAL_RESPONSE}
)
FROM needed EXCEPT FROM answered
"""

PROFILE_HISTORY = f"""
WITH changes AS (
    SELECT * FROM (SELECT *, json_array(company, location, public_repos, followers) AS tracked
                   FROM ({_PROFILE_RESPONSES}))
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY username ORDER BY fetched_at, fetch_id)
)
SELECT username, (row_number() OVER in_time)::INT AS version, company, location, public_repos,
       followers, fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY username ORDER BY fetched_at, fetch_id)
"""
