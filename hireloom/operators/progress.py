"""Stage progression metrics: wait times, drop-off, cohorts and historical snapshots.

All operators use ``stage_order`` rather than stage names, which are entered manually. Histories are
first deduplicated to one row per candidate and stage order, so a candidate ID with a large share of
the transitions does not skew windows or joins.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.conventions import HIRED_ORDER
from hireloom.functions.expressions import constant
from hireloom.functions.hiring import applied_month, format_month
from hireloom.functions.numbers import rounded_percent
from hireloom.operators.joins import salted_left_join
from hireloom.sources.scratch import checkpointed


def stage_entries(transitions: DataFrame) -> DataFrame:
    """Return the earliest entry date for each candidate and stage order."""
    return transitions.groupBy("candidate_id", "stage_order").agg(
        F.min("entered_date").alias("entered_date")
    )


def stage_waits(transitions: DataFrame) -> DataFrame:
    """Return stage entries with ``wait_days`` until the next consecutive stage, if it was entered.

    Otherwise ``wait_days`` is null. ``is_highest`` flags the highest stage each candidate reached.
    """
    candidate_window = Window.partitionBy("candidate_id").orderBy("stage_order")
    next_order = F.lead("stage_order").over(candidate_window)
    wait_days = F.datediff(
        F.lead("entered_date").over(candidate_window), "entered_date"
    )
    return stage_entries(transitions).withColumns(
        {
            "wait_days": F.when(next_order - 1 == F.col("stage_order"), wait_days),
            "is_highest": next_order.isNull(),
        }
    )


def join_candidates(df: DataFrame, candidates: DataFrame, *columns: str) -> DataFrame:
    """Inner join to ``candidates`` on ``candidate_id``, adding the given candidate ``columns``."""
    return df.join(
        candidates.select(F.col("id").alias("candidate_id"), *columns), "candidate_id"
    )


def _wait_histogram(waits: DataFrame) -> DataFrame:
    """Count completed waits by duration, giving a compact histogram for exact quantiles."""
    completed = waits.filter(F.col("wait_days") >= 0)
    return completed.groupBy("department", "stage_order", "wait_days").count()


def department_bottlenecks(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Summarize waits by department and stage, flagging each department's longest mean wait."""
    waits = join_candidates(stage_waits(transitions), candidates, "department")
    stage_stats = (
        _wait_histogram(waits)
        .groupBy("department", "stage_order")
        .agg(
            F.sum("count").alias("candidates"),
            (F.sum(F.col("wait_days") * F.col("count")) / F.sum("count")).alias(
                "avg_days"
            ),
            F.percentile("wait_days", 0.5, F.col("count")).alias("median_days"),
            F.max("wait_days").alias("max_days"),
        )
    )
    max_avg_days = F.max("avg_days").over(Window.partitionBy("department"))
    return stage_stats.withColumn("is_bottleneck", F.col("avg_days") == max_avg_days)


def stalled_candidates(
    candidates: DataFrame,
    transitions: DataFrame,
    as_of: date,
    wait_percentile: int = 90,
    closed_after_days: int = 60,
) -> DataFrame:
    """Return open candidates whose wait exceeds the ``wait_percentile`` of completed waits.

    The percentile is computed per department and stage. Rejections aren't recorded, so a wait
    longer than ``closed_after_days`` is treated as a rejection.
    """
    waits = checkpointed(
        join_candidates(stage_waits(transitions), candidates, "department")
    )
    group_cols = ["department", "stage_order"]
    stage_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("count").over(stage_window.orderBy("wait_days"))
    thresholds = (
        _wait_histogram(waits)
        .withColumn(
            "suffices",
            cumulative_count * 100
            >= F.sum("count").over(stage_window) * wait_percentile,
        )
        .filter("suffices")
        .groupBy(*group_cols)
        .agg(F.min("wait_days").alias("usual_days"))
        .select(F.struct(*group_cols).alias("step"), "usual_days")
    )
    open_waits = (
        waits.filter(F.col("is_highest") & (F.col("stage_order") < HIRED_ORDER))
        .withColumn("waiting_days", F.datediff(F.lit(as_of), "entered_date"))
        .filter(F.col("waiting_days") <= closed_after_days)
        .withColumn("step", F.struct(*group_cols))
    )
    return (
        salted_left_join(open_waits, thresholds, "step", spread_by="candidate_id")
        .filter(F.col("waiting_days") > F.col("usual_days"))
        .select(
            F.col("candidate_id").alias("id"), *group_cols, "waiting_days", "usual_days"
        )
    )


def expected_hires(
    candidates: DataFrame,
    transitions: DataFrame,
    as_of: date,
    closed_after_days: int = 60,
) -> DataFrame:
    """Count open candidates and estimate the resulting hires per department and stage.

    Inactivity usually means rejection, so hire probability falls as a candidate waits. It is
    estimated as the hire rate of closed cases in the same department and stage that had not
    advanced after the same number of days. If there are none, it falls back to all departments,
    then to all closed cases of any stage and duration. The estimate is null if no case is closed.
    """
    higher_stages_window = (
        Window.partitionBy("candidate_id")
        .orderBy(F.desc("stage_order"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome_cols = {
        "left_date": F.min("entered_date").over(higher_stages_window),
        "was_hired": F.bool_or(F.col("stage_order") == HIRED_ORDER).over(
            higher_stages_window
        ),
    }
    stage_intervals = (
        stage_entries(transitions.filter(F.col("entered_date") <= F.lit(as_of)))
        .withColumns(outcome_cols)
        .filter(F.col("stage_order") < HIRED_ORDER)
    )
    days_since_entry = F.datediff(F.lit(as_of), "entered_date")
    wait_days = F.coalesce(
        F.datediff("left_date", "entered_date") - 1, days_since_entry
    )
    is_closed = days_since_entry > closed_after_days
    group_cols = ["department", "stage_order"]
    counts_by_wait = checkpointed(
        join_candidates(stage_intervals, candidates, "department")
        .groupBy(*group_cols, wait_days.alias("waited"))
        .agg(
            F.count_if(is_closed).alias("closed"),
            F.count_if(is_closed & F.col("was_hired")).alias("hired"),
            F.count_if(~is_closed & F.isnull("left_date")).alias("open"),
        )
    )

    def hire_rate_by(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc("waited"))
        return F.try_divide(F.sum("hired").over(window), F.sum("closed").over(window))

    overall_rate = counts_by_wait.agg(
        F.try_divide(F.sum("hired"), F.sum("closed"))
    ).first()[0]
    hire_probability = F.coalesce(
        hire_rate_by(*group_cols), hire_rate_by("stage_order"), F.lit(overall_rate)
    )
    return (
        counts_by_wait.withColumn("likely", F.col("open") * hire_probability)
        .groupBy(*group_cols)
        .agg(
            F.sum("open").alias("open_candidates"),
            F.sum("likely").alias("expected_hires"),
        )
        .filter("open_candidates > 0")
    )


def step_conversion(candidates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute each stage's conversion rate (advanced / reached) by department and source."""
    highest_stages = transitions.groupBy("candidate_id").agg(
        F.max("stage_order").alias("progress")
    )
    reached = F.sum("count")
    advanced = F.sum(
        F.when(F.col("progress") > F.col("stage_order"), F.col("count")).otherwise(0)
    )
    stages_reached = F.sequence(F.lit(0), F.least("progress", F.lit(HIRED_ORDER - 1)))
    return (
        join_candidates(
            highest_stages.filter("progress >= 0"), candidates, "department", "source"
        )
        .groupBy("department", "source", "progress")
        .count()
        .withColumn("stage_order", F.explode(stages_reached))
        .groupBy("department", "source", "stage_order")
        .agg(
            reached.alias("reached"),
            advanced.alias("advanced"),
            rounded_percent(advanced, reached).alias("step_pct"),
        )
    )


def weekly_stage_snapshot(
    candidates: DataFrame, transitions: DataFrame, as_of: date
) -> DataFrame:
    """Count candidates per department and stage on every Sunday up to ``as_of``.

    Each stage interval emits +1 in the week it starts and -1 in the week a higher stage is entered.
    Only the running totals are exploded into weeks, which avoids a row per candidate per week.
    """
    higher_stages_window = (
        Window.partitionBy("candidate_id")
        .orderBy(F.desc("stage_order"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_sunday = F.lit(as_of - timedelta(days=as_of.isoweekday() % 7))
    stage_intervals = (
        stage_entries(transitions.filter(F.col("entered_date") <= last_sunday))
        .withColumn("arrives", F.next_day(F.date_sub("entered_date", 1), "Sun"))
        .withColumn("leaves", F.min("arrives").over(higher_stages_window))
        .filter(F.isnull("leaves") | (F.col("arrives") < F.col("leaves")))
    )
    group_cols = ["department", "stage_order"]
    entry_exit_deltas = F.stack(F.lit(2), "arrives", F.lit(1), "leaves", F.lit(-1))
    weekly_deltas = (
        join_candidates(stage_intervals, candidates, "department")
        .select(*group_cols, entry_exit_deltas.alias("week", "change"))
        .filter(F.isnotnull("week"))
        .groupBy(*group_cols, "week")
        .agg(F.sum("change").alias("change"))
    )
    week_window = Window.partitionBy(*group_cols).orderBy("week")
    running_totals = weekly_deltas.withColumns(
        {
            "candidates": F.sum("change").over(week_window),
            "until": F.coalesce(
                F.date_sub(F.lead("week").over(week_window), 7), last_sunday
            ),
        }
    )
    sundays = F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS")))
    return running_totals.filter("candidates > 0").select(
        sundays.alias("week_end"), *group_cols, "candidates"
    )


def cohort_hire_curves(
    candidates: DataFrame,
    transitions: DataFrame,
    as_of: date,
    horizons: Sequence[int] = (14, 30, 60, 90),
) -> DataFrame:
    """Compute each monthly cohort's hire rate at each horizon, in days since applying.

    A candidate is only counted for horizons that have fully elapsed by ``as_of``.
    """
    hires = (
        transitions.filter(F.col("stage_order") == HIRED_ORDER)
        .groupBy(F.col("candidate_id").alias("id"))
        .agg(F.min("entered_date").alias("hired_date"))
    )
    horizon_end = F.date_add("applied_date", "horizon_days")
    is_eligible = horizon_end <= F.lit(as_of)
    eligible = F.count_if(is_eligible)
    hired = F.count_if(is_eligible & (F.col("hired_date") <= horizon_end))
    return (
        candidates.join(hires, "id", "left")
        .withColumn("month", applied_month())
        .withColumn(
            "horizon_days", F.explode(constant(sorted(set(horizons)), "array<int>"))
        )
        .groupBy("month", "horizon_days")
        .agg(
            eligible.alias("eligible"),
            hired.alias("hired"),
            rounded_percent(hired, eligible).alias("hire_rate_pct"),
        )
        .withColumn("month", format_month("month"))
    )


def stage_wait_survival(transitions: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve of waits per stage, censoring open waits at ``as_of``."""
    waits = stage_waits(
        transitions.filter(
            (F.col("entered_date") <= F.lit(as_of))
            & F.col("stage_order").between(0, HIRED_ORDER)
        )
    ).filter(F.col("stage_order") < HIRED_ORDER)
    duration = F.coalesce("wait_days", F.datediff(F.lit(as_of), "entered_date"))
    duration_counts = (
        waits.select(
            "stage_order",
            duration.alias("days"),
            F.isnotnull("wait_days").alias("moved"),
        )
        .filter("days >= 0")
        .groupBy("stage_order", F.col("days").alias("wait_days"))
        .agg(F.count("*").alias("ended"), F.count_if("moved").alias("advanced"))
    )
    stage_window = Window.partitionBy("stage_order")
    at_risk = F.sum("ended").over(stage_window.orderBy(F.desc("wait_days")))
    conditional_survival = 1 - F.col("advanced") / F.col("at_risk")
    return (
        duration_counts.select(
            "stage_order", "wait_days", at_risk.alias("at_risk"), "advanced"
        )
        .filter("advanced > 0")
        .withColumn(
            "still_waiting",
            F.product(conditional_survival).over(stage_window.orderBy("wait_days")),
        )
    )
