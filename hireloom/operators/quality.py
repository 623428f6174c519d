"""Data quality checks for stored tables. Violations are reported for the caller to handle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.conventions import STAGES
from hireloom.functions.expressions import matching_labels
from hireloom.functions.hiring import stage_name
from hireloom.operators.keyed import union_all
from hireloom.sources.schemas import (
    CANDIDATES,
    GITHUB_LANGUAGES,
    GITHUB_PROFILES,
    GITHUB_REPOS,
    STAGE_TRANSITIONS,
    Table,
)


@dataclass(frozen=True)
class Constraints:
    """Not-null and foreign key constraints for a table, checked in addition to key uniqueness.

    If ``parent`` is set, the table's first key column is a foreign key to the parent table.
    """

    table: Table
    required: tuple[str, ...] = ()
    parent: Table | None = None


STORED_TABLE_CONSTRAINTS = (
    Constraints(
        CANDIDATES,
        required=(
            "name",
            "email",
            "department",
            "role",
            "location",
            "source",
            "current_stage",
            "applied_date",
            "last_stage_date",
        ),
    ),
    Constraints(
        STAGE_TRANSITIONS,
        required=("candidate_id", "stage_name", "stage_order", "entered_date"),
        parent=CANDIDATES,
    ),
    Constraints(GITHUB_PROFILES),
    Constraints(
        GITHUB_REPOS, required=("username", "repo_name"), parent=GITHUB_PROFILES
    ),
    Constraints(
        GITHUB_LANGUAGES,
        required=("username", "repo_name", "language"),
        parent=GITHUB_PROFILES,
    ),
)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return union_all(counts)


def _build_check_report(
    table: Table,
    df: DataFrame,
    row_count: Column,
    checks: Mapping[tuple[str, str], Column],
) -> DataFrame:
    """Build one report row per ``(rule, column)``, aggregating ``df`` in a single pass."""
    check_results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.zeroifnull(violations).alias("violations"),
        )
        for (rule, column), violations in checks.items()
    ]
    totals = df.agg(
        F.array(*check_results).alias("lines"),
        F.zeroifnull(row_count).alias("row_count"),
    )
    return totals.select(
        F.lit(table.name).alias("table_name"), F.inline("lines"), "row_count"
    )


def _check_table(
    tables: Mapping[str, DataFrame], constraints: Constraints
) -> DataFrame:
    """Check all constraints in one scan, aggregating by key before joining to the parent table."""
    table = constraints.table
    parent = constraints.parent
    # Count nulls in key columns after the aggregation to avoid shuffling extra counters.
    null_aliases = {column: f"null_{column}" for column in constraints.required}
    non_key_null_counts = [
        F.count_if(F.isnull(c)).alias(null_aliases[c])
        for c in null_aliases
        if c not in table.key
    ]
    key_null_counts = {
        null_aliases[c]: F.when(F.isnull(c), F.col("count"))
        for c in null_aliases
        if c in table.key
    }
    counts = (
        tables[table.name]
        .groupBy(*table.key)
        .agg(F.count("*").alias("count"), *non_key_null_counts)
        .withColumns({"keys": F.lit(1), **key_null_counts})
    )
    checks = {
        ("not_null", column): F.sum(alias) for column, alias in null_aliases.items()
    }
    checks["key", ",".join(table.key)] = F.sum(F.col("count") - F.col("keys"))
    if parent:
        foreign_key = table.key[0]
        parent_keys = (
            tables[parent.name].select(F.col(parent.key[0]).alias("parent")).distinct()
        )
        counts = (
            counts.groupBy(foreign_key)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("count", "keys", *null_aliases.values())
                ]
            )
            .join(parent_keys, F.col(foreign_key) == F.col("parent"), "left")
        )
        is_orphan = F.isnotnull(foreign_key) & F.isnull("parent")
        checks["foreign_key", foreign_key] = F.sum(F.when(is_orphan, F.col("count")))
    return _build_check_report(table, counts, F.sum("count"), checks)


def check_constraints(
    tables: Mapping[str, DataFrame],
    constraints: Sequence[Constraints] = STORED_TABLE_CONSTRAINTS,
) -> DataFrame:
    """Return the violation count for each not-null, unique key and foreign key constraint."""
    return union_all(
        _check_table(tables, table_constraints) for table_constraints in constraints
    )


def _summarize_histories(transitions: DataFrame) -> DataFrame:
    """Return each candidate's highest stage and flag duplicate, missing or out-of-order stages."""
    entries = transitions.groupBy("candidate_id", "stage_order").agg(
        F.min("entered_date").alias("entered_date"), F.count("*").alias("logged")
    )
    order = F.col("stage_order").cast("bigint")
    candidate_window = Window.partitionBy("candidate_id").orderBy("stage_order")
    is_out_of_order = (F.lag(order).over(candidate_window) == order - 1) & (
        F.col("entered_date") < F.lag("entered_date").over(candidate_window)
    )
    return (
        entries.withColumn("precedes_lower", is_out_of_order)
        .groupBy("candidate_id")
        .agg(
            F.max("stage_order").alias("top_order"),
            F.max_by("entered_date", "stage_order").alias("top_date"),
            (F.max("logged") > 1).alias("repeats"),
            (F.count_if(order >= 0) <= F.max(order)).alias("skips"),
            F.bool_or("precedes_lower").alias("runs_backwards"),
        )
    )


def reconcile_stage_history(
    candidates: DataFrame, transitions: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return ``(candidate_id, problem)`` per history error or mismatch with the candidate row."""
    joined = _summarize_histories(transitions).join(
        candidates, F.col("candidate_id") == F.col("id"), "full"
    )
    has_candidate = F.isnotnull("id")
    has_history = F.isnotnull("candidate_id")
    expected_days = F.datediff("last_stage_date", "applied_date")
    stage_matches = F.col("current_stage").eqNullSafe(stage_name("top_order", stages))
    problems = matching_labels(
        {
            "orphan": ~has_candidate,
            "repeated_stage": F.col("repeats"),
            "gap": F.col("skips"),
            "backwards": F.col("runs_backwards"),
            "no_history": ~has_history,
            "days_mismatch": F.col("time_in_pipeline_days") != expected_days,
            "date_mismatch": F.col("last_stage_date") != F.col("top_date"),
            "stage_mismatch": has_candidate & has_history & ~stage_matches,
        }
    )
    return joined.select(
        F.coalesce("candidate_id", "id").alias("candidate_id"),
        F.explode(problems).alias("problem"),
    )
