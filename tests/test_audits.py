"""Tests for audits of on-disk checkpoint and output directories, and of corrupt file listings."""

import os
import time

import pytest

from sensorweir.operators import checkpoints
from sensorweir.plans import audits
from sensorweir.plans.landing import run_landing_services
from sensorweir.sources.listing import list_files
from tests.support import at, make_dataframe, message, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def stack(spark, tmp_path_factory):
    """Run both landing services, then delete one output file, append to one and add an orphan.

    Return the input directory, the output root and the expected problem for each affected file.
    """
    base_dir = tmp_path_factory.mktemp("stack")
    rows = [
        message(h * 3600, topic)
        for topic in ("topic-json", "topic-parq")
        for h in range(3)
    ]
    data_dir = write_tables(base_dir / "data", messages=rows)
    output_root = base_dir / "out"
    run_landing_services(spark, data_dir, str(output_root))
    missing_file, resized_file, intact_file = sorted(
        output_root.glob("json/date=*/hour=*/part-*")
    )
    missing_file.unlink()
    resized_file.write_text(resized_file.read_text() + "\n")
    orphan_file = intact_file.with_name("part-empty.json")
    orphan_file.touch()
    os.utime(orphan_file, (time.time() + 60,) * 2)
    return (
        data_dir,
        output_root,
        {
            str(missing_file): "missing",
            str(resized_file): "size_mismatch",
            str(orphan_file): "orphan",
        },
    )


def test_commit_audit_reports_missing_resized_and_orphan_files(spark, stack):
    data_dir, output_root, expected_problems = stack
    audit_df = audits.sink_commit_audit(spark, data_dir, output_root=str(output_root))
    assert (
        dict(collect_sorted_rows(audit_df.select("file_path", "problem")))
        == expected_problems
    )


def test_latest_files_includes_empty_and_uncommitted_files(spark, stack):
    data_dir, output_root, _ = stack
    latest_rows = collect_sorted_rows(
        audits.latest_files(spark, data_dir, output_root=output_root.as_uri())
    )
    assert [row[:2] for row in latest_rows] == [
        (f"{output_root}/{sink}", recency)
        for sink in ("json", "parquet")
        for recency in (1, 2)
    ]
    assert latest_rows[0][2].endswith("part-empty.json")


def test_health_report_reads_checkpoint_and_output_directories(spark, stack):
    data_dir, output_root, _ = stack
    report_df = audits.stack_health_report(
        spark, data_dir, f"{output_root}/checkpoints", str(output_root)
    )
    assert collect_sorted_rows(
        report_df.select("sink", "messages", "batches", "data_files", "complete")
    ) == [
        ("json", 3, 1, 3, True),
        ("parquet", 3, 1, 3, True),
    ]


def test_latest_batches_reads_checkpoint_directory(spark, tmp_path):
    for name, text in {
        "offsets/9": 'v1\n{"batchTimestampMs":1730592000000}\n{"t":{"0":5,"1":6}}',
        "commits/9": "v1",
        "offsets/10": "",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    latest_df = audits.latest_batches(spark, "unused", checkpoint_root=str(tmp_path))
    assert collect_sorted_rows(latest_df.drop("checkpoint", "modified_at")) == [
        (1, 10, False, None, None),
        (2, 9, True, at(0), 11),
    ]


def test_missing_directory_returns_empty_listing(spark, tmp_path):
    assert list_files(spark, str(tmp_path / "missing")).isEmpty()


def test_parses_only_complete_well_typed_batch_files(spark):
    # Synthetic checkpoint files, most of them deliberately malformed.
    header = '{"batchTimestampMs":5}'
    valid_contents = [
        f"v1\n{header}\n{offsets}" for offsets in ("{}", '{"t":{}}', '{"t":{"0":1}}\n-')
    ]
    malformed_contents = [
        f"v1\n{header}\n{offsets}"
        for offsets in (
            "",
            "-",
            "[]",
            '{"logOffset":3}',
            '{"t":null}',
            '{"t":{"0":null}}',
            '{"t":{"0":"1"}}',
            '{"t":{"0":1.5}}',
            '{"t":{"x":1}}',
            '{"t":{"0":1}',
        )
    ] + [
        f'v1\n{{"batchTimestampMs":{ms}}}\n{{}}' for ms in ('"5"', "5.5", "null", 2**62)
    ]
    contents = valid_contents + malformed_contents
    listing = [
        (f"c/offsets/{batch_id}", at(0), text) for batch_id, text in enumerate(contents)
    ]
    parsed_df = checkpoints.parse_batch_files(
        make_dataframe(spark, "checkpoint_files", listing)
    )
    assert parsed_df.count() == len(contents)
    assert collect_sorted_rows(parsed_df.dropna().select("batch_id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_root_without_scheme_uses_default_file_system(spark, tmp_path):
    (tmp_path / "disk").mkdir()
    data_dir = f"file://{write_tables(tmp_path / 'data', messages=[message(0)])}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.site.link./lake", (tmp_path / "disk").as_uri()
    )
    run_landing_services(spark, data_dir, "viewfs://site/lake/out")

    session = spark.newSession()
    session.conf.set("fs.defaultFS", "viewfs://site")
    latest_rows = collect_sorted_rows(
        audits.latest_files(session, data_dir, output_root="/lake/out")
    )
    assert [row[0] for row in latest_rows] == ["/lake/out/parquet"]
    assert (
        audits.sink_commit_audit(session, data_dir, output_root="/lake/out").count()
        == 0
    )


def test_listing_raises_when_root_is_not_visible_to_executors(spark, tmp_path):
    root = tmp_path / "only here"
    root.mkdir()
    listing_df = list_files(spark, str(root))
    root.rmdir()
    with pytest.raises(Exception, match="only here"):
        listing_df.collect()


def test_large_commit_log_is_split_on_line_boundaries(spark, tmp_path):
    entry_template = (
        '{{"path":"file:///t/date=d/hour=1/part-{}","size":1,"action":"add"}}'
    )
    (tmp_path / "_spark_metadata").mkdir()
    lines = map(entry_template.format, range(70_000))
    (tmp_path / "_spark_metadata" / "9.compact").write_text("\n".join(lines))
    assert list_files(spark, str(tmp_path)).count() == 2
    assert (
        audits.sink_commit_audit(spark, "", output_root=str(tmp_path)).count() == 70_000
    )
