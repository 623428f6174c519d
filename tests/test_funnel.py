import csv
import io
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hireloom.conventions import STAGES
from hireloom.operators import funnel, measures
from hireloom.plans.funnel import export_funnel_reports, refresh_dashboard_measures
from hireloom.sources.schemas import CANDIDATES, DASHBOARD_MEASURES, STAGE_TRANSITIONS
from hireloom.sources.tables import read_table, read_tables
from tests.support import collect_as_map, make_df, collect_tuples

START = date(2026, 1, 1)

# Reference funnel: the number of candidates reaching each stage, by department.
EXPECTED_STAGE_COUNTS = {
    "Data & Analytics": (615, 369, 254, 190, 177, 156, 130),
    "Engineering": (1028, 699, 488, 400, 366, 315, 236),
    "Product": (271, 144, 84, 55, 49, 41, 34),
    "Sales & Marketing": (642, 433, 364, 315, 285, 236, 172),
    "Talent Acquisition": (444, 328, 271, 233, 217, 204, 178),
}


def make_stage_transition(candidate_id, order, day_offset=0):
    return {
        "candidate_id": candidate_id,
        "stage_name": STAGES[order],
        "stage_order": order,
        "entered_date": START + timedelta(day_offset),
    }


@pytest.fixture(scope="module")
def known_funnel(spark):
    candidates, transitions = [], []
    for department, stage_counts in EXPECTED_STAGE_COUNTS.items():
        for last_stage, (count, next_count) in enumerate(pairwise((*stage_counts, 0))):
            for _ in range(count - next_count):
                candidate_id = len(candidates)
                candidates.append(
                    {
                        "id": candidate_id,
                        "department": department,
                        "current_stage": STAGES[last_stage],
                    }
                )
                transitions += [
                    make_stage_transition(candidate_id, order, 2 * order)
                    for order in range(last_stage + 1)
                ]
    return make_df(spark, CANDIDATES, candidates), make_df(
        spark, STAGE_TRANSITIONS, transitions
    )


def test_conversion_rates_match_known_funnel(known_funnel):
    counts = (3000, 1973, 1461, 1193, 1094, 952, 750)
    rates = (100.0, 65.8, 48.7, 39.8, 36.5, 31.7, 25.0)
    assert collect_tuples(funnel.funnel_conversion(*known_funnel)) == list(
        zip(STAGES, counts, rates)
    )
    assert collect_tuples(measures.conversion_rate(known_funnel[0])) == [(25.0,)]


def test_acceptance_rates_match_known_funnel(known_funnel):
    report_df = funnel.offer_acceptance(known_funnel[0])
    assert collect_tuples(report_df, "department", "acceptance_rate_pct") == [
        ("Talent Acquisition", 87.3),
        ("Data & Analytics", 83.3),
        ("Product", 82.9),
        ("Engineering", 74.9),
        ("Sales & Marketing", 72.9),
    ]


def test_heatmap_matches_known_funnel(known_funnel):
    assert collect_tuples(funnel.department_stage_heatmap(*known_funnel)) == [
        (department, stage, count)
        for department, stage_counts in EXPECTED_STAGE_COUNTS.items()
        for stage, count in zip(STAGES, stage_counts)
    ]


def test_report_metrics_round_half_away_from_zero(spark):
    stages = ["Hired"] + ["Applied"] * 15
    rows = [{"source": "Fair", "current_stage": stage} for stage in stages]
    assert collect_tuples(funnel.source_roi(make_df(spark, CANDIDATES, rows))) == [
        ("Fair", 16, 1, 6.3, None, None)
    ]


def test_bottlenecks_ignore_stage_gaps_and_count_repeated_stages(spark):
    rows = [
        make_stage_transition(1, 0),
        make_stage_transition(1, 1, 2),
        make_stage_transition(1, 3, 9),
    ]
    rows += [
        make_stage_transition(2, 0),
        make_stage_transition(2, 1, 1),
        make_stage_transition(2, 1, 7),
    ]
    report_df = funnel.stage_bottlenecks(make_df(spark, STAGE_TRANSITIONS, rows))
    assert collect_tuples(report_df) == [("Applied", "Screened", 3, 3.3, 7)]


def test_bottlenecks_count_a_trillion_pairs_without_materializing_them(spark):
    order = (F.col("id") % 2).cast("int")
    transitions_df = spark.range(2_000_000).select(
        F.lit(1).alias("candidate_id"),
        order.cast("string").alias("stage_name"),
        order.alias("stage_order"),
        F.date_add(F.lit(START), order * 3).alias("entered_date"),
    )
    assert collect_tuples(funnel.stage_bottlenecks(transitions_df)) == [
        ("0", "1", 10**12, 3.0, 3)
    ]


def test_weighted_time_to_hire_divides_by_row_count_not_total_weight(spark):
    rows = [("a", 10, 5), ("a", 20, 4), ("b", 30, None), ("b", None, 9), ("c", None, 9)]
    columns = ("role", "time_in_pipeline_days", "experience_years")
    candidates_df = make_df(
        spark, CANDIDATES, [dict(zip(columns, row)) for row in rows]
    )
    weighted_df = measures.weighted_time_to_hire(candidates_df, by=["role"])
    assert collect_as_map(weighted_df, "role", "weighted_tth") == {
        "a": 16.0,
        "b": 15.0,
        "c": None,
    }


def csv_record(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        f"{v:.1f}" if isinstance(v, float) else v for v in values
    )
    return buffer.getvalue()


def test_export_writes_standard_csv_and_overwrites_previous_reports(
    spark, data_dir, awkward_dir, tmp_path
):
    export_funnel_reports(spark, awkward_dir, str(tmp_path))
    actual = sorted(
        collect_tuples(export_funnel_reports(spark, data_dir, str(tmp_path)))
    )

    expected = []
    tables = read_tables(spark, data_dir, CANDIDATES, STAGE_TRANSITIONS)
    for name, report_df in funnel.funnel_reports(*tables).items():
        lines = [
            csv_record(row) for row in [report_df.columns, *collect_tuples(report_df)]
        ]
        assert (tmp_path / f"{name}.csv").read_bytes() == "".join(lines).encode()
        expected += [
            (name, line_number, line[:-2]) for line_number, line in enumerate(lines)
        ]
    assert actual == expected
    assert len(list(tmp_path.glob("[!.]*"))) == 8


def test_refresh_overwrites_measures_table(spark, awkward_dir, empty_dir, tmp_path):
    refresh_dashboard_measures(spark, awkward_dir, str(tmp_path))
    refresh_dashboard_measures(spark, empty_dir, str(tmp_path))
    stored_df = read_table(spark, str(tmp_path), DASHBOARD_MEASURES)
    assert collect_tuples(stored_df) == [(None, None, None, None, 0, 0.0, None)]
