from pathlib import Path

import pytest

from hireloom.catalog import JOBS
from hireloom.cli import build_parser, main
from hireloom.sources.schemas import GITHUB_SCORES
from hireloom.sources.tables import read_table
from tests.support import collect_tuples


@pytest.mark.parametrize("arguments", [[], *([job] for job in JOBS)], ids=" ".join)
def test_help_prints_usage_for_every_job(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: hireloom" in capsys.readouterr().out


def test_job_guide_matches_job_docstrings():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, job in JOBS.items():
        assert (
            f"| `{name}` | {job.__doc__.splitlines()[0].replace('``', '`')} |" in guide
        )


def test_prints_report(spark, sample_dir, capsys):
    main(
        [
            "conversion_rate",
            "--data-dir",
            sample_dir,
            "--by",
            "source",
            "role",
            "--show",
            "2",
        ]
    )
    header = capsys.readouterr().out.splitlines()[1]
    assert header.replace(" ", "") == "|source|role|conversion_rate|"


def test_jobs_write_output_and_respect_as_of_date(spark, sample_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    save_dir = str(tmp_path / "saved")
    main(
        [
            "score_developers",
            "--data-dir",
            sample_dir,
            "--out-dir",
            out_dir,
            "--show",
            "0",
        ]
    )
    assert not read_table(spark, out_dir, GITHUB_SCORES).isEmpty()
    main(
        [
            "developer_activity",
            "--data-dir",
            sample_dir,
            "--as-of",
            "2999-01-01",
            "--save",
            save_dir,
        ]
    )
    assert set(collect_tuples(spark.read.parquet(save_dir), "recency_score")) <= {
        (0,),
        (3,),
        (5,),
    }


def test_stream_respects_files_per_batch_option(spark, awkward_dir, tmp_path):
    dir_args = ["--data-dir", awkward_dir, "--out-dir", str(tmp_path)]
    main(["stream_profile_upserts", *dir_args, "--files-per-batch", "1"])
    assert len(list((tmp_path / "live_profiles").iterdir())) == 2


def test_write_job_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["load_candidates", "--data-dir", "anywhere"])
    assert "--out-dir" in capsys.readouterr().err
