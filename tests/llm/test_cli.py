import pytest

from hireloom.catalog import discover_jobs
from hireloom.llm import jobs
from hireloom.llm.__main__ import main


@pytest.mark.parametrize("job", discover_jobs(jobs))
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and "--data-dir" in capsys.readouterr().out


def test_save_option_writes_result_to_parquet(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "saved")
    main(
        [
            "format_conversations",
            "--data-dir",
            sample_dir,
            "--save",
            output_dir,
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(output_dir).first().formatted.startswith("<|im_start|>")
