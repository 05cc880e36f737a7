import pytest

from sensorweir import cli
from sensorweir.plans import sql
from sensorweir.sinks.file_table import landed_table
from tests.support import message, collect_sorted_rows, write_tables


def test_every_job_is_listed_with_a_summary(capsys):
    cli.main(["jobs"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(sql.list_sql_jobs()) <= set(summaries) == set(cli.jobs())


def test_job_accepts_parameters_as_cli_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, messages=[message(0, "a"), message(1, "b", battery_level=7)]
    )
    job_args = ["run", "land_readings_unpartitioned", "--data", data_dir]
    cli.main([*job_args, "--topic", "b", "--save", f"{tmp_path}/result"], spark)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result").select("battery_level")
    ) == [(7,)]
    with pytest.raises(SystemExit):
        cli.main([*job_args, "--no-such-option"], spark)


def test_published_readings_can_be_tailed_and_landed(spark, tmp_path, capsys):
    source_args = ["--folder", f"{tmp_path}/topics"]
    trigger_args = ["--trigger", "available-now"]
    path_args = [
        "--output-root",
        f"{tmp_path}/lake",
        "--checkpoint-root",
        f"{tmp_path}/checkpoints",
    ]
    cli.main(["publish", *source_args, "--random", "25"], spark)
    cli.main(
        ["tail", *source_args, *trigger_args, "--topic", "topic-json", "--rows", "3"],
        spark,
    )
    cli.main(
        [
            "land",
            *source_args,
            *trigger_args,
            *path_args,
            "--option",
            "maxFilesPerTrigger=4",
        ],
        spark,
    )
    assert capsys.readouterr().out.count("iot_device_") == 3
    assert landed_table(f"{tmp_path}/lake/json", "json").read(spark).count() == 25
