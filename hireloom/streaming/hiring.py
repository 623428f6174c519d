"""Live tables for the hiring process, updated from stage transitions and applications."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.conventions import HIRED_ORDER, OFFERED_ORDER
from hireloom.functions.numbers import round_one_decimal, rounded_percent
from hireloom.operators import applications
from hireloom.operators.joins import filter_by_keys
from hireloom.session import run_concurrently
from hireloom.sources.schemas import (
    APPLICATIONS,
    CANDIDATES,
    REJECTED_APPLICATIONS,
    STAGE_TRANSITIONS,
    Table,
)
from hireloom.sources.scratch import checkpointed, resolve_output_dir
from hireloom.sources.tables import read_table
from hireloom.streaming.live_table import LiveTable
from hireloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    is_first_batch_with,
    read_stream,
    run_batches,
    with_batch_time,
)

LATE_AFTER_DAYS = 7
OFFER_DUE_DAYS = 14

DEPARTMENT_FUNNEL = Table(
    "live_department_funnel",
    "department string, stage_name string, candidate_count bigint, pct_of_department double",
    key=("department", "stage_name"),
)
DAILY_STAGE_ENTRIES = Table(
    "live_daily_stage_entries",
    "entered_date date, stage_order int, entries bigint, late_entries bigint, repeats bigint",
    key=("entered_date", "stage_order"),
)
STAGE_MOVES = Table(
    "live_stage_moves",
    "candidate_id bigint, stage_order int, entered_date date, left_date date, days_in_stage int",
    key=("candidate_id", "stage_order"),
)
_OFFER_DDL = "candidate_id bigint, offered_date date, due_date date, hired_date date"
OFFERS = Table(
    "live_offers", f"{_OFFER_DDL}, is_current boolean", key=("due_date", "candidate_id")
)
OVERDUE_OFFERS = Table(
    "live_overdue_offers", f"{_OFFER_DDL}, is_overdue boolean", ("candidate_id",)
)
OFFER_AS_OF_DATE = Table("live_offer_clock", "today date")
COUNTED_APPLICATIONS = Table(
    "live_counted_applications",
    "id bigint, source string, quality_score int, hired boolean",
    key=("id",),
)
SOURCE_CONVERSION = Table(
    "live_source_conversion",
    "source string, total_applicants bigint, total_hired bigint, hire_conversion_pct double, "
    "avg_quality_score double, rated bigint, rating_sum bigint",
    key=("source",),
)
LIVE_REJECTED_APPLICATIONS = Table(
    "live_rejected_applications", REJECTED_APPLICATIONS.ddl, REJECTED_APPLICATIONS.key
)


def _min_date_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("entered_date")))


def stream_department_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain candidate counts per department and stage, with their share of the department.

    The stream is deduplicated by candidate and stage, so batches only increment the counts.
    Each batch joins to a two-column projection of the candidates table as of the start of the run.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    funnel = LiveTable(spark, out_dir, DEPARTMENT_FUNNEL)
    candidates = read_table(spark, data_dir, CANDIDATES).selectExpr(
        "id AS candidate_id", "department"
    )

    @cache
    def get_headcounts() -> DataFrame:
        return checkpointed(
            candidates.groupBy("department").agg(F.count("*").alias("headcount"))
        )

    def update_funnel(batch_df: DataFrame, batch_id: int) -> None:
        enriched = batch_df.join(
            filter_by_keys(candidates, batch_df.select("candidate_id")), "candidate_id"
        )
        deltas = enriched.select(
            *DEPARTMENT_FUNNEL.key, F.lit(1).alias("candidate_count")
        )
        totals = funnel.plus(deltas, batch_id).join(
            get_headcounts(), "department", "left"
        )
        share = rounded_percent("candidate_count", "headcount")
        funnel.replace(totals.withColumn("pct_of_department", share), batch_id)

    transitions = read_stream(spark, data_dir, STAGE_TRANSITIONS, out_dir, pace)
    first_entries = deduplicate_stream(transitions.select("candidate_id", "stage_name"))
    run_batches(first_entries, update_funnel, out_dir, DEPARTMENT_FUNNEL, pace)
    return funnel.read()


def stream_daily_stage_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts of stage entries, entries recorded over a week late, and duplicates.

    Late-arriving rows update past dates: a row can add an entry or a duplicate, or reclassify a
    late entry as recorded on time.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    daily_counts = LiveTable(spark, out_dir, DAILY_STAGE_ENTRIES)
    key_cols = list(DAILY_STAGE_ENTRIES.key)

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        is_entry = F.isnotnull("candidate_id")
        batch_counts = batch_df.select(
            *key_cols,
            (is_entry & F.col("is_new")).cast("int").alias("entries"),
            (is_entry & F.col("is_newly_timely")).cast("int").alias("timely"),
            F.when(~is_entry, F.col("rows")).alias("rows"),
        )
        previous_counts = daily_counts.read(batch_id).selectExpr(
            *key_cols,
            "entries",
            "entries - late_entries AS timely",
            "entries + repeats AS rows",
        )
        entries = F.sum("entries")
        totals = (
            previous_counts.unionByName(batch_counts)
            .groupBy(*key_cols)
            .agg(
                entries.alias("entries"),
                (entries - F.sum("timely")).alias("late_entries"),
                (F.max("rows") - entries).alias("repeats"),
            )
        )
        daily_counts.replace(totals, batch_id)

    # Count each row twice: under its candidate, and under a null id for the daily running total.
    candidate_or_null = F.explode(F.array("candidate_id", F.lit(None)))
    is_timely = F.datediff(F.to_date("recorded_at"), "entered_date") <= LATE_AFTER_DAYS
    updates = (
        with_batch_time(read_stream(spark, data_dir, STAGE_TRANSITIONS, out_dir, pace))
        .withColumn("candidate_id", candidate_or_null)
        .groupBy(*key_cols, "candidate_id")
        .agg(
            F.count("*").alias("rows"),
            is_first_batch_with().alias("is_new"),
            is_first_batch_with(is_timely).alias("is_newly_timely"),
        )
    )
    run_batches(updates, update_daily_counts, out_dir, DAILY_STAGE_ENTRIES, pace)
    return daily_counts.read()


def stream_stage_moves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per candidate and completed stage, with its duration in days.

    A transition starts its own stage and ends the previous one. Aggregating it under both avoids
    a stream-stream join and lets out-of-order events correct the start or end date.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    moves = LiveTable(spark, out_dir, STAGE_MOVES)
    stage_order = F.try_subtract("stage_order", "closes").alias("stage_order")
    completed_stages = (
        read_stream(spark, data_dir, STAGE_TRANSITIONS, out_dir, pace)
        .withColumn("closes", F.explode(F.lit([0, 1])))
        .groupBy("candidate_id", stage_order)
        .agg(
            _min_date_where(F.col("closes") == 0).alias("entered_date"),
            _min_date_where(F.col("closes") == 1).alias("left_date"),
        )
        .withColumn("days_in_stage", F.datediff("left_date", "entered_date"))
        .filter(F.isnotnull("days_in_stage"))
    )
    run_batches(completed_stages, moves.upsert, out_dir, STAGE_MOVES, pace)
    return moves.read()


def stream_overdue_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for each offer not followed by a hire within two weeks.

    The as-of date comes from the latest ``recorded_at`` seen, not the wall clock, so replays are
    deterministic. Each batch checks the offers it changed and those that became due as the as-of
    date advanced. An alert is retracted by setting ``is_overdue`` to false.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    offers = LiveTable(spark, out_dir, OFFERS, ranged_by="due_date")
    alerts, as_of_table = (
        LiveTable(spark, out_dir, table) for table in (OVERDUE_OFFERS, OFFER_AS_OF_DATE)
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        dates = as_of_table.read(batch_id).unionByName(
            batch_df, allowMissingColumns=True
        )
        max_date = F.max(F.coalesce("today", "last_recorded"))
        prev_as_of, as_of = dates.agg(F.max("today"), max_date).first()
        updated_offers = batch_df.filter(F.isnotnull("offered_date")).drop(
            "due_dates", "last_recorded"
        )
        is_past_due = F.col("due_date") < F.lit(as_of)
        days = spark.range(
            (as_of - prev_as_of).days if prev_as_of else 0, numPartitions=1
        )
        days = days.select(
            F.date_add(F.lit(prev_as_of), F.col("id").cast("int")).alias("due_date")
        )
        newly_due = (
            offers.read(batch_id, keys=days).filter("is_current").drop("is_current")
        )
        to_check = newly_due.join(
            updated_offers, "candidate_id", "left_anti"
        ).unionByName(updated_offers)
        # An earlier offer changes the due date, so rows keyed by old due dates must be invalidated.
        offer_rows = batch_df.withColumn("due_date", F.explode("due_dates"))
        offer_rows = offer_rows.withColumn(
            "is_current", F.col("due_date") == F.array_min("due_dates")
        )
        is_overdue = is_past_due & (
            F.isnull("hired_date") | (F.col("hired_date") > F.col("due_date"))
        )
        as_of_df = spark.range(1, numPartitions=1).select(F.lit(as_of).alias("today"))
        run_concurrently(
            spark,
            lambda: offers.upsert(offer_rows, batch_id),
            lambda: alerts.upsert(
                to_check.withColumn("is_overdue", is_overdue), batch_id
            ),
            lambda: as_of_table.replace(as_of_df, batch_id),
        )

    # Other stages only advance the as-of date, so they share one state row with a null candidate.
    stage_order = F.col("stage_order")
    candidate_key = F.when(
        stage_order.isin(OFFERED_ORDER, HIRED_ORDER), F.col("candidate_id")
    )
    due_date = F.date_add("entered_date", OFFER_DUE_DAYS)
    updates = (
        read_stream(spark, data_dir, STAGE_TRANSITIONS, out_dir, pace)
        .groupBy(candidate_key.alias("candidate_id"))
        .agg(
            _min_date_where(stage_order == OFFERED_ORDER).alias("offered_date"),
            _min_date_where(stage_order == HIRED_ORDER).alias("hired_date"),
            F.collect_set(F.when(stage_order == OFFERED_ORDER, due_date)).alias(
                "due_dates"
            ),
            F.max(F.to_date("recorded_at")).alias("last_recorded"),
        )
        .withColumn("due_date", F.array_min("due_dates"))
    )
    run_batches(updates, update_alerts, out_dir, OVERDUE_OFFERS, pace)
    return alerts.read().filter("is_overdue").drop("is_overdue")


def _conversion_deltas(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        "source",
        F.lit(sign).alias("total_applicants"),
        (F.col("hired").cast("int") * sign).alias("total_hired"),
        (F.isnotnull("quality_score").cast("int") * sign).alias("rated"),
        (F.zeroifnull("quality_score").cast("bigint") * sign).alias("rating_sum"),
    )


def stream_source_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain applicant counts, hire counts and mean rating per source as applications change.

    The state store holds the latest submission per candidate. Each candidate's contribution is
    persisted so that an update can retract it from the totals. Invalid submissions are
    quarantined.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    report = LiveTable(spark, out_dir, SOURCE_CONVERSION)
    contributions = LiveTable(spark, out_dir, COUNTED_APPLICATIONS, ranged_by="id")
    quarantine = LiveTable(spark, out_dir, LIVE_REJECTED_APPLICATIONS)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        current = batch_df.filter(F.isnull("invalid")).select("id", "newest.*")
        previous = contributions.read(batch_id, keys=current.select("id"))
        deltas = _conversion_deltas(current, 1).union(_conversion_deltas(previous, -1))
        totals = (
            report.plus(deltas, batch_id)
            .filter("total_applicants > 0")
            .withColumn(
                "hire_conversion_pct",
                rounded_percent("total_hired", "total_applicants"),
            )
            .withColumn(
                "avg_quality_score",
                round_one_decimal(F.try_divide("rating_sum", "rated")),
            )
        )
        invalid = batch_df.filter(F.isnotnull("invalid")).select("invalid.*")
        run_concurrently(
            spark,
            lambda: report.replace(totals, batch_id),
            lambda: contributions.upsert(current, batch_id),
            lambda: quarantine.upsert(
                applications.rejected_submissions(invalid), batch_id
            ),
        )

    submissions = read_stream(spark, data_dir, APPLICATIONS, out_dir, pace)
    is_hired = F.size("stage_dates") > HIRED_ORDER
    fields = F.struct("source", "quality_score", is_hired.alias("hired"))
    latest_fields = F.max_by(fields, F.struct(*applications.SUBMISSION_ORDER)).alias(
        "newest"
    )
    latest_submissions = (
        applications.valid_submissions(submissions).groupBy("id").agg(latest_fields)
    )
    invalid = submissions.filter(~applications.is_valid()).select(
        F.struct("*").alias("invalid")
    )
    updates = latest_submissions.unionByName(invalid, allowMissingColumns=True)
    run_batches(updates, update_totals, out_dir, SOURCE_CONVERSION, pace)
    return report.read().drop("rated", "rating_sum")
