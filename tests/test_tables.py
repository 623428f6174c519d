from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hireloom.sources.exports import write_exchange
from hireloom.sources.schemas import Table
from hireloom.sources.scratch import resolve_output_dir, get_checkpoint_dir
from hireloom.sources.tables import (
    publish_table,
    read_table,
    table_exists,
    writable_copy,
    write_table,
)
from hireloom.sources.versions import SNAPSHOT, list_committed_versions
from hireloom.streaming.live_table import LiveTable
from tests.support import (
    reset_run_state,
    collect_as_map,
    add_source_file,
    make_df,
    read_parquet_rows,
)

PETS = Table("pets", "id bigint, name string", key=("id",))


def make_pets_df(spark, names):
    return make_df(
        spark, PETS, [{"id": key, "name": name} for key, name in names.items()]
    )


def collect_names_by_id(df):
    return collect_as_map(df, "id", "name")


def test_table_can_be_overwritten_from_itself(spark, tmp_path):
    base_dir = str(tmp_path / "odd [name] {a,b}")
    assert not table_exists(spark, base_dir, PETS)
    original_df = write_table(make_pets_df(spark, {1: "rex"}), base_dir, PETS)
    write_table(original_df.withColumn("name", F.upper("name")), base_dir, PETS)
    assert collect_names_by_id(read_table(spark, base_dir, PETS)) == {1: "REX"}
    assert collect_names_by_id(original_df) == {1: "rex"}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    write_table(make_pets_df(spark, {1: "rex"}), str(tmp_path), PETS)
    failing_df = spark.range(8).withColumn(
        "name", F.when(F.col("id") == 7, F.raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        write_table(failing_df, str(tmp_path), PETS)
    assert collect_names_by_id(read_table(spark, str(tmp_path), PETS)) == {1: "rex"}
    write_table(make_pets_df(spark, {2: "tom"}), str(tmp_path), PETS)
    assert collect_names_by_id(read_table(spark, str(tmp_path), PETS)) == {2: "tom"}


def test_append_preserves_source_rows_and_files(spark, tmp_path):
    base_dir = add_source_file(tmp_path, PETS, [{"id": 1, "name": "rex"}])
    write_table(make_pets_df(spark, {2: "tom"}), base_dir, PETS, mode="append")
    write_table(make_pets_df(spark, {3: "kit"}), base_dir, PETS, mode="append")
    assert collect_names_by_id(read_table(spark, base_dir, PETS)) == {
        1: "rex",
        2: "tom",
        3: "kit",
    }
    assert len(list((tmp_path / "pets.parquet").iterdir())) == 1


def test_write_conforms_column_order_and_types_to_schema(spark, tmp_path):
    stored_df = write_table(
        spark.sql("SELECT 'x' AS extra, 5 AS name, 1 AS id"), str(tmp_path), PETS
    )
    assert stored_df.dtypes == [("id", "bigint"), ("name", "string")]
    assert collect_names_by_id(stored_df) == {1: "5"}


def test_read_table_supports_json_source(spark, tmp_path):
    (tmp_path / "pets.json").write_text('{"name": "rex", "id": 1}\n')
    assert collect_names_by_id(read_table(spark, str(tmp_path), PETS, "json")) == {
        1: "rex"
    }


def test_writable_copy_is_created_only_once(spark, tmp_path):
    source = add_source_file(tmp_path / "in", PETS, [{"id": 1}])
    target = str(tmp_path / "out")
    assert collect_names_by_id(writable_copy(spark, source, target, PETS)) == {1: None}
    write_table(make_pets_df(spark, {2: "tom"}), target, PETS)
    assert collect_names_by_id(writable_copy(spark, source, target, PETS)) == {2: "tom"}


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = resolve_output_dir(spark, None)
    second = resolve_output_dir(spark, None)
    assert first != second
    assert Path(first).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_export_round_trips_and_malformed_record_raises(spark, tmp_path):
    names = {1: 'two\nlines, "quoted" \\', 2: "", 3: None, 4: " padded "}
    write_exchange(make_pets_df(spark, names), str(tmp_path), PETS.name, "csv")
    assert collect_names_by_id(read_table(spark, str(tmp_path), PETS, "csv")) == names
    (tmp_path / "pets.csv" / "more.csv").write_text("id,name\nfive,tom\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        collect_names_by_id(read_table(spark, str(tmp_path), PETS, "csv"))


def test_read_includes_source_files_added_after_latest_version(spark, tmp_path):
    base_dir = add_source_file(tmp_path, PETS, [{"id": 1, "name": "rex"}])
    write_table(
        read_table(spark, base_dir, PETS).withColumn("name", F.upper("name")),
        base_dir,
        PETS,
    )
    add_source_file(tmp_path, PETS, [{"id": 2, "name": "tom"}])
    assert collect_names_by_id(read_table(spark, base_dir, PETS)) == {
        1: "REX",
        2: "tom",
    }
    write_table(read_table(spark, base_dir, PETS), base_dir, PETS)
    assert collect_names_by_id(read_table(spark, base_dir, PETS)) == {
        1: "REX",
        2: "tom",
    }


def test_published_table_has_fixed_path_and_survives_failed_write(spark, tmp_path):
    for names in ({1: "rex", 2: "tom"}, {3: "kit"}):
        publish_table(make_pets_df(spark, names), str(tmp_path), PETS)
    failing_df = spark.range(8).withColumn(
        "name", F.when(F.col("id") == 7, F.raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        publish_table(failing_df, str(tmp_path), PETS)
    assert read_parquet_rows(tmp_path, PETS) == [{"id": 3, "name": "kit"}]


def test_live_table_reads_latest_rows_and_expires_only_its_own_versions(
    spark, tmp_path
):
    expected = {key: f"pet {key}" for key in range(3, 2_000)}
    LiveTable(spark, str(tmp_path), PETS).replace(make_pets_df(spark, expected), 0)
    reset_run_state()
    live_table = LiveTable(spark, str(tmp_path), PETS, snapshot_every=2)
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: "c", 3: "d"},
        {1: None},
        {1: "e"},
        {2: None},
    ]
    batches += [
        {key: name.upper() for key, name in expected.items() if key > 9},
        {4: None},
        {},
    ]
    snapshot_versions = set()
    for batch_id, changes in enumerate(batches, start=1):
        previous, expected = expected, expected | changes
        live_table.upsert(make_pets_df(spark, changes).coalesce(1), batch_id)
        assert collect_names_by_id(live_table.read()) == expected
        assert collect_names_by_id(live_table.read(before_batch=batch_id)) == previous
        versions = list(list_committed_versions(spark, str(tmp_path), PETS))
        snapshot_versions |= {
            version.number for version in versions if version.kind == SNAPSHOT
        }
    assert snapshot_versions == {0, 2, 4, 6, 8}
    assert [version.number for version in versions] == [8, 7, 6, 5, 4, 0]
    for keys in (range(2, 5), range(5, 900)):
        keys_df = spark.range(keys.start, keys.stop)
        assert collect_names_by_id(live_table.read(keys=keys_df)) == {
            key: expected[key] for key in keys
        }


def test_batch_replay_is_idempotent_and_lost_checkpoint_is_detected(spark, tmp_path):
    live_table = LiveTable(
        spark, str(tmp_path), Table("visits", "id bigint, seen bigint", key=("id",))
    )
    visit_df = spark.range(1).withColumn("seen", F.lit(1))
    for batch_id in (0, 1, 1):
        live_table.replace(live_table.plus(visit_df, batch_id), batch_id)
    assert collect_as_map(live_table.read(), "id", "seen") == {0: 2}
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        live_table.replace(visit_df, 0)
