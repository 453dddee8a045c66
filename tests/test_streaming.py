"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.rows import get_file_mtimes, make_line, write_files, write_table
from vatloom.sources.schemas import DELIVERIES, LINES, LONG, TEXT, build_schema
from vatloom.streaming.base import read_parquet_stream
from vatloom.streaming.history import History
from vatloom.streaming.json_files import StreamingJsonConverter, stream_json_file_paths
from vatloom.streaming.ledger import DistinctLines
from vatloom.streaming.vat import MonthlyVatReturn


def delete_last_commit(path):
    """Delete the last checkpoint commit to simulate a crash after the batch was written."""
    commits_dir = path / "checkpoint/commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


def stream_batches(spark, sink, input_dir, table, *batches):
    for rows in batches:
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
        )
    stream = read_parquet_stream(spark, str(input_dir), table.schema, files_per_batch=1)
    sink.start(stream, partitions=2).awaitTermination()


@pytest.mark.parametrize("replacing", [False, True])
def test_long_history_lookup_reads_few_files(spark, tmp_path, replacing):
    history = History(
        spark, str(tmp_path), build_schema(nr=LONG, batch=LONG), replacing
    )
    for batch_id in [*range(17), *range(16, 35)]:
        history.write(
            batch_id, spark.sql(f"SELECT {batch_id % 20}L AS nr, {batch_id}L AS batch")
        )
    previous = history.before(34, spark.range(20).toDF("nr"))
    assert len(previous.inputFiles()) == 4
    assert sorted(row.batch for row in previous.collect()) == list(
        range(14 * replacing, 34)
    )
    assert sorted(row.batch for row in history.read().collect()) == list(
        range(15 * replacing, 35)
    )


def test_memo_is_excluded_until_vat_code_arrives(spark, tmp_path):
    vat_return = MonthlyVatReturn(spark, f"{tmp_path}/table")

    def ingest_and_get_base_totals(row):
        stream_batches(spark, vat_return, tmp_path / "inbox", LINES, [row])
        return [total.base_total for total in vat_return.read().collect()]

    assert ingest_and_get_base_totals(make_line(1, 80000, "C", 10, "M")) == []
    assert ingest_and_get_base_totals(
        make_line(1, 15000, "C", 2, "M", vatid="S21")
    ) == [10]
    assert ingest_and_get_base_totals(
        make_line(1, 15000, "C", 2, "M", vatid="S21")
    ) == [10]
    assert ingest_and_get_base_totals(make_line(1, 80000, "C", 5, "M")) == [15]


def test_starting_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream_batches(
        spark, DistinctLines(spark, f"{tmp_path}/table"), tmp_path / "inbox", LINES, []
    )
    assert spark.conf.getAll == original_conf


def test_landing_json_files_are_converted_once(spark, tmp_path):
    # Synthetic files; b.json is intentionally truncated.
    first_batch = {
        "a 1%.json": '[{"x": 1, "y": 2}]',
        "b.json": '[{"x"',
        "sub/c.json": "[{}]",
        "d.txt": "d",
    }
    second_batch = {"e.json": "[]", "f.json": '[{"z": 1}, {"z": 1}]', "zero.json": ""}
    second_batch |= {"_x.json": '[{"a": 1}]', ".y.json": '[{"a": 1}]'}

    def ingest_files(files):
        folder = write_files(tmp_path / "landing zone", files)
        converter = StreamingJsonConverter(spark, f"{tmp_path}/table", folder)
        converter.start(
            stream_json_file_paths(spark, folder), partitions=2
        ).awaitTermination()
        return converter

    ingest_files(first_batch)
    delete_last_commit(tmp_path / "table")
    ingest_files({})
    original_mtimes = get_file_mtimes(tmp_path / "landing zone/a 1%.json.csv")
    assert_same_rows(
        collect_rows(ingest_files(second_batch).read()),
        brute_force.expected_json_log(first_batch | second_batch),
    )
    assert (
        original_mtimes
        and get_file_mtimes(tmp_path / "landing zone/a 1%.json.csv") == original_mtimes
    )


def test_handles_duplicate_notifications_and_empty_or_missing_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "landing", {"a.json": '[{"x": 1}]', "empty.json": ""}
    )
    (tmp_path / "landing/folder.json").mkdir()
    (tmp_path / "notices").mkdir()
    batches = [["a.json", "empty.json"], ["a.json", "folder.json", "vanished.json"]]
    for batch_id, filenames in enumerate(batches):
        pq.write_table(
            pa.table({"filepath": filenames}), tmp_path / f"notices/{batch_id}.parquet"
        )
    notifications = read_parquet_stream(
        spark, f"{tmp_path}/notices", build_schema(filepath=TEXT), files_per_batch=1
    )
    converter = StreamingJsonConverter(spark, f"{tmp_path}/table", folder)
    converter.start(notifications, partitions=2).awaitTermination()
    assert sorted(collect_rows(converter.read().select("filepath", "status"))) == [
        ("a.json", "converted"),
        ("empty.json", "rejected"),
        ("folder.json", "rejected"),
        ("vanished.json", "rejected"),
    ]
