"""Test atomic publishing and the CLI's exit codes and error messages."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from musterbook import cli, scratch
from musterbook.publishing import run
from musterbook.schemas import SIGNUP_HEADERS
from tests.compare import values
from tests.samples import shift, signup

NAMES = ("first", "second", "third")


class SimulatedFailure(Exception):
    pass


def publish(spark, store, row_count, run_time, fail_after=None, resume=False):
    """Publish datasets of `row_count` rows each and return the names of those written."""
    written = []

    def record_write(name):
        written.append(name)
        if name == fail_after:
            raise SimulatedFailure

    datasets = dict.fromkeys(NAMES, lambda: spark.range(row_count, numPartitions=1))
    store.publish(datasets, "Games", run_time, resume=resume, on_written=record_write)
    return written


def seen(store):
    return set(values(store.summary(), "row_count", "last_updated"))


def snapshot_files(directory: Path):
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def run_publish_command(data_dir, output_dir, *extra_args):
    inputs = {"--signups": "signups", "--shifts": "shifts", "--rules": "venue_rules"}
    input_args = [
        f"{option}={data_dir}/{table}.parquet" for option, table in inputs.items()
    ]
    return cli.main(
        ["publish", *input_args, f"--output={output_dir}", "--event=Games", *extra_args]
    )


def test_csv_inputs_publish_roster_without_contact_details(spark, tmp_path):
    # The volunteer and address are synthetic.
    amy = signup("Amy", phone="555 0100", comment="call me")
    files = {
        "rules.csv": "Keyword,Location\nArena,Arena\nGate,Elsewhere\n,\n",
        "sheet.csv": "Task,Job Location,Date,Start Time,End Time,Spots\n"
        "Gate - Cup (Arena),Arena,2025/06/01,9:00 AM,11:00 AM,2\n",
        "signups.csv": ",".join(SIGNUP_HEADERS.values())
        + "\n"
        + ",".join(str(amy.get(name, "")) for name in SIGNUP_HEADERS),
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    catalog_dir = f"{tmp_path}/catalog"
    output_dir = f"{tmp_path}/out"
    source_arg = f"--source={tmp_path}/sheet.csv"
    assert cli.main(["refresh-catalog", source_arg, f"--target={catalog_dir}"]) == 0
    input_args = [f"--{name}={tmp_path}/{name}.csv" for name in ("signups", "rules")]
    options = ["--input-format=csv", "--format=csv", "--visible-only", "--event=Games"]
    dir_args = [f"--shifts={catalog_dir}", f"--output={output_dir}"]
    assert cli.main(["publish", *input_args, *dir_args, *options]) == 0

    roster_df = run.open_report_store(spark, output_dir).read("checkin_roster")
    assert values(roster_df, "location", "first_name") == [
        ("Arena", "Amy"),
        ("Arena", None),
    ]
    assert not {"email", "phone", "comment"} & set(roster_df.columns)


def test_failed_strict_run_leaves_reports_unchanged(spark, tables_of, tmp_path):
    warnings_only_dir = tables_of(
        shifts=[shift(1)], signups=[signup("Amy", email=None), signup("Bo")]
    )
    assert (
        run_publish_command(
            warnings_only_dir, tmp_path, "--run-time=2030-01-02 03:04:05"
        )
        == 0
    )
    averages_df = run.open_report_store(spark, str(tmp_path)).read("workload_averages")
    assert values(averages_df, "people", "last_updated") == [(2, "2030/01/02 03:04:05")]
    before = snapshot_files(tmp_path / "reports")

    invalid_dir = tables_of(
        shifts=[shift(None)], signups=[signup("Cy", task="Lake", end_time="late")]
    )
    assert run_publish_command(invalid_dir, tmp_path) == cli.EXIT_STOPPED
    assert snapshot_files(tmp_path / "reports") == before
    findings_df = spark.read.schema("finding string").parquet(f"{tmp_path}/findings/*")
    assert sorted(values(findings_df)) == [
        ("bad_end",),
        ("missing_spots",),
        ("unknown_venue",),
    ]


def test_rejects_input_missing_required_column(spark, tables_of, tmp_path, capsys):
    data_dir = tables_of(signups=[signup("Amy")])
    export_path = f"{data_dir}/signups.parquet"
    pq.write_table(
        pq.read_table(export_path).drop_columns(["email", "phone"]), export_path
    )
    assert run_publish_command(data_dir, tmp_path) == cli.EXIT_REFUSED
    assert "lacks required columns: email\n" in capsys.readouterr().err
    assert not snapshot_files(tmp_path)


def test_quarantined_file_aborts_strict_run(spark, tables_of, tmp_path):
    (tmp_path / "in.csv").write_text("Task,Date\nGate,2030/06/01\n")
    input_args = [
        f"--signups={tmp_path}/in.csv",
        f"--shifts={tmp_path}/in.csv",
        "--input-format=csv",
    ]
    assert (
        run_publish_command(tables_of(), tmp_path / "out", *input_args)
        == cli.EXIT_STOPPED
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2
    assert not (tmp_path / "out" / "reports").exists()


def test_stage_table_writes_to_configured_checkpoint_dir(spark):
    staged_df = scratch.stage_table(spark.range(3))
    assert all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in file
        for file in staged_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
