"""Probabilistic record linkage of candidates to developers (after Fellegi and Sunter, 1969).

The two datasets share no join key. A link requires the candidate's name, ignoring initials, to
match the developer's profile name or login. Among name matches, agreement on city or between a
listed skill and a developer's language raises the odds of a link, and disagreement lowers them.
The weights are learned from the data without labelled pairs.

To avoid comparing every pair with the same name, developers are first aggregated to one row per
name and combination of comparison field values, and candidates are joined to those rows.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.contacts import normalise_email
from hireloom.functions.hiring import normalised_skills
from hireloom.functions.text import normalise_label, strip_accents
from hireloom.operators.joins import salted_left_join
from hireloom.operators.sourcing import languages_written
from hireloom.sources.scratch import checkpointed

# Priors and their pseudo-counts: the probability that a one-to-one name match is a true match, and
# the probabilities that a field agrees for a match (m) or by chance (u).
PRIOR_SAME_PERSON, PRIOR_PAIRS = 0.9, 20
PRIOR_AGREEMENT = 0.8
PRIOR_CHANCE = 0.1
PRIOR_SIGHTINGS = 4

_COMPARISON_FIELDS = ("city", "language")

# Blocking key sentinels for any value and for a missing value. Real values never contain a comma.
_ANY, _NONE = ",any", ",none"

_NON_MATCHES_PER_WINDOW = 1_000


class _LinkageOdds(NamedTuple):
    """The odds that a name match is a different person, and the per-field likelihood ratios for
    agreement and disagreement."""

    stranger: float
    agreeing: dict[str, float]
    differing: dict[str, float]


def _name_key(name: Column) -> Column:
    """Build a key ignoring case, accents, punctuation, initials and word order; null if empty."""
    tokens = F.regexp_extract_all(
        F.lower(strip_accents(name)), F.lit(r"\p{L}{2,}|\p{Lo}"), 0
    )
    return F.nullif(F.array_join(F.sort_array(tokens), " "), F.lit(""))


def _city() -> Column:
    """Extract the city (``location`` up to its first comma) as an array of zero or one elements."""
    city = F.regexp_replace(
        normalise_label(F.substring_index("location", ",", 1)), "^greater | area$", ""
    )
    return F.array_except(F.array(strip_accents(city)), F.lit([None, ""]))


def _agreement_patterns(name_matches: DataFrame) -> list:
    """Count field agreement patterns for one-to-one name matches and for random non-matches."""
    unique_matches = name_matches.filter("profiles = 1 AND applications = 1")
    id_hash = F.xxhash64("id")
    bucket_window = Window.partitionBy(
        F.pmod(id_hash, F.lit(unique_matches.count() // _NON_MATCHES_PER_WINDOW + 1))
    )

    def build_comparison_vector(other: str) -> Column:
        def compare_field(field: str) -> Column:
            both_present = (F.size(field) > 0) & (F.size(f"{other}.{field}") > 0)
            return F.when(
                both_present, F.arrays_overlap(field, f"{other}.{field}")
            ).alias(field)

        return F.struct(*map(compare_field, _COMPARISON_FIELDS)).alias(other)

    pairs = unique_matches.withColumn(
        "stranger", F.lag("namesake").over(bucket_window.orderBy(id_hash))
    )
    # Each of the four comparisons has three outcomes, so this collects at most 81 rows.
    return (
        pairs.groupBy(
            build_comparison_vector("namesake"), build_comparison_vector("stranger")
        )
        .count()
        .collect()
    )


def _estimate_odds(patterns: list) -> _LinkageOdds:
    """Estimate the linkage odds by expectation-maximisation over matches and non-matches."""

    def estimate_agreement_rates(
        pattern_counts: list[tuple], prior: float
    ) -> dict[str, float]:
        return {
            field: (
                sum(count for pattern, count in pattern_counts if pattern[field])
                + prior * PRIOR_SIGHTINGS
            )
            / (
                sum(
                    count
                    for pattern, count in pattern_counts
                    if pattern[field] is not None
                )
                + PRIOR_SIGHTINGS
            )
            for field in _COMPARISON_FIELDS
        }

    def likelihood(pattern, rates: dict[str, float]) -> float:
        observed = (field for field in _COMPARISON_FIELDS if pattern[field] is not None)
        return math.prod(
            rates[field] if pattern[field] else 1 - rates[field] for field in observed
        )

    name_match_counts = [(pattern, count) for pattern, _, count in patterns]
    u_probs = estimate_agreement_rates(
        [(pattern, count) for _, pattern, count in patterns], PRIOR_CHANCE
    )
    match_rate, m_probs = PRIOR_SAME_PERSON, estimate_agreement_rates(
        name_match_counts, PRIOR_AGREEMENT
    )
    for _ in range(200):
        expected_matches = []
        for pattern, count in name_match_counts:
            p_match = match_rate * likelihood(pattern, m_probs)
            p_non_match = (1 - match_rate) * likelihood(pattern, u_probs)
            expected_matches.append(
                (pattern, count * p_match / (p_match + p_non_match))
            )
        m_probs = estimate_agreement_rates(expected_matches, PRIOR_AGREEMENT)
        match_rate = (
            sum(count for _, count in expected_matches)
            + PRIOR_SAME_PERSON * PRIOR_PAIRS
        ) / (sum(count for _, count in name_match_counts) + PRIOR_PAIRS)
    return _LinkageOdds(
        (1 - match_rate) / match_rate,
        {
            field: max(m_probs[field] / u_probs[field], 1.0)
            for field in _COMPARISON_FIELDS
        },
        {
            field: min((1 - m_probs[field]) / (1 - u_probs[field]), 1.0)
            for field in _COMPARISON_FIELDS
        },
    )


def _candidates_with_name_matches(
    candidates: DataFrame, developers: DataFrame
) -> DataFrame:
    """Return candidates matching a developer's name, with comparison fields and name frequencies."""
    person_key = F.coalesce(normalise_email("email"), F.col("id").cast("string"))
    keyed_candidates = checkpointed(
        candidates.select(
            "id",
            "location",
            "skills",
            person_key.alias("person"),
            _name_key(F.col("name")).alias("name_key"),
        )
    )
    developers_by_name = developers.groupBy("name_key").agg(
        F.count("*").alias("profiles"),
        F.min_by(F.struct(*_COMPARISON_FIELDS), "username").alias("namesake"),
    )
    name_stats = (
        keyed_candidates.groupBy("name_key")
        .agg(
            F.count("*").alias("applications"),
            F.count_distinct("person").alias("persons"),
        )
        .join(developers_by_name, "name_key")
    )
    return (
        salted_left_join(keyed_candidates, name_stats, "name_key", spread_by="id")
        .filter(F.isnotnull("profiles"))
        .withColumns({"city": _city(), "language": normalised_skills()})
        .drop("location", "skills", "person")
    )


def _with_blocking_keys(df: DataFrame, is_asking: bool) -> DataFrame:
    """Explode to one row per combination of comparison field values, keyed by ``block``.

    Developers are indexed under each of their values plus ``_ANY``, or under ``_NONE`` if the field
    is empty. Candidates (``is_asking``) probe for each of their values plus both sentinels.
    """
    for field in _COMPARISON_FIELDS:
        index_sentinel = F.array(F.when(F.size(field) > 0, _ANY).otherwise(_NONE))
        values = F.concat(field, F.lit([_ANY, _NONE]) if is_asking else index_sentinel)
        df = df.withColumn(f"has_{field}", F.size(field) > 0)
        df = df.withColumn(field, F.explode(values))
    return df.withColumn("block", F.concat_ws(",", "name_key", *_COMPARISON_FIELDS))


def _link(candidates: DataFrame, developers: DataFrame) -> DataFrame:
    """Link to developers that have ``username``, ``name``, ``location`` and a ``language`` list."""
    # Ignore single-word logins, which are mostly nicknames.
    login_key = F.regexp_substr(_name_key(F.col("username")), F.lit("^[^ ]++ .+"))
    name_keys = F.array_distinct(
        F.array_compact(F.array(_name_key(F.col("name")), login_key))
    )
    developers = checkpointed(
        developers.select(
            "username", "language", _city().alias("city"), F.explode(name_keys)
        )
    ).withColumnRenamed("col", "name_key")
    name_matches = checkpointed(_candidates_with_name_matches(candidates, developers))
    odds = _estimate_odds(_agreement_patterns(name_matches))
    blocks = (
        _with_blocking_keys(developers, is_asking=False)
        .groupBy("block")
        .agg(F.min("username").alias("username"), F.count("*").alias("rivals"))
    )

    # Developers who agree on a field are also counted in its _ANY block, so their own block adds
    # only the incremental weight to avoid double counting.
    weight = F.lit(1.0)
    incremental_weight = F.col("rivals")
    agrees = {}
    for field in _COMPARISON_FIELDS:
        agrees[field] = ~F.col(field).isin(_ANY, _NONE)
        disagrees = (F.col(field) == _ANY) & F.col(f"has_{field}")
        fallback_weight = F.when(disagrees, odds.differing[field]).otherwise(1.0)
        agreement_gain = odds.agreeing[field] - odds.differing[field]
        weight *= F.when(agrees[field], odds.agreeing[field]).otherwise(fallback_weight)
        incremental_weight *= F.when(agrees[field], agreement_gain).otherwise(
            fallback_weight
        )
    link = F.struct(
        weight.alias("weight"),
        agrees["city"].alias("same_city"),
        agrees["language"].alias("same_language"),
        (-F.col("rivals")).alias("rarity"),
        F.when(agrees["language"], F.col("language")).alias("shared_language"),
        "username",
    )
    block_type_cols = [
        F.when(~agrees[field], F.col(field)) for field in _COMPARISON_FIELDS
    ]
    name_frequency = F.greatest("persons", "profiles")
    no_match_weight = name_frequency * (1 + odds.stranger) - F.col("profiles")
    return (
        salted_left_join(
            _with_blocking_keys(name_matches, is_asking=True),
            blocks,
            "block",
            spread_by="id",
        )
        .filter(F.isnotnull("username"))
        .repartition("id")
        .groupBy("id", no_match_weight.alias("none"), *block_type_cols)
        .agg(F.max(link).alias("link"), F.max(incremental_weight).alias("excess"))
        .groupBy("id", "none")
        .agg(F.max("link").alias("link"), F.sum("excess").alias("all"))
        .select(
            "id",
            "link.username",
            (F.col("link.weight") / (F.col("all") + F.col("none"))).alias("confidence"),
            "link.same_city",
            "link.shared_language",
        )
    )


def link_candidates_to_developers(
    candidates: DataFrame, profiles: DataFrame, languages: DataFrame
) -> DataFrame:
    """Return the most likely profile for each candidate whose name matches a developer's.

    ``confidence`` is that profile's weight divided by the total weight of all hypotheses: this
    profile, another profile with the same name, or no profile at all.
    """
    language_sets = (
        languages_written(languages).groupBy("username").agg(F.collect_set("language"))
    )
    developers = profiles.join(
        language_sets.toDF("username", "language"), "username", "left"
    )
    return _link(
        candidates, developers.withColumn("language", F.coalesce("language", F.array()))
    )


def link_candidates_to_sourced_developers(
    candidates: DataFrame, sourced: DataFrame
) -> DataFrame:
    """Link candidates to the developers saved by sourcers. Developer emails are not used."""
    normalised = F.transform(
        F.coalesce("languages", F.array()), lambda language: normalise_label(language)
    )
    languages = F.array_except(normalised, F.lit([None, ""]))
    return _link(candidates, sourced.withColumn("language", languages))
