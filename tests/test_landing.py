"""Tests for folder listing and conversion. All files are synthetic, including malformed ones."""

import io
import json
import os
import random

import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.rows import get_file_mtimes, write_files
from vatloom.landing import folder as landing
from vatloom.landing.csv_to_parquet import convert_csv_folder
from vatloom.landing.folder import LandingFolder, list_folder
from vatloom.landing.json_records import read_objects
from vatloom.landing.json_to_csv import convert_json_files, convert_json_folder

OTHER_FILES = {
    "UPPER.CSV": "a\n1\n",
    "UPPER.JSON": '[{"a": 1}]',
    "old.csv.bak": "a\n1\n",
    "year=2023/inner.csv": "a\n1\n",
    "folder.json/inner.json": '[{"a": 1}]',
}
CSV_FILES = {
    "kinds.csv": "whole;huge;part;day;flag;comma;mixed;no day;blank\n"
    "+1;99999999999999999999;1.50;2024-02-29;true;1,5;7;2023-02-29;\n"
    "-007;1;-0.0;2024-01-01;FALSE;2,5;n/a;2024-01-01;\n"
    ";;0;;True;; 7;;\n"
    "1;1;1.5;2024-01-01;false;1,5;7;;\n",
    "line ends.csv": 'a;b\r\n"x\r\ny";1\r\n"x\ny";2\r\n\r\n"semi;colon";"3"\r\nlast;4',
    "quotes.csv": 'a;"b;c"\n"12\\" model";12" model\n"";"\\\\"\nback\\slash;"é\U0001f600"\n',
    "ragged.csv": "a;b;c\n1\n1;2;3;4;5;6;7;8;9;10;11;12\n1\n;;\n",
    "rates.csv.copy.csv": "﻿rate\n1.5\n",
    "_hidden: [odd] 100%.csv": "a\n1\n",
    "a+b é%20.csv": "file.no;`x`\n1;2\n",
    "header only.csv": "a;b\n",
    "nothing.csv": "",
}
JSON_FILES = {
    "values.json": '[{"z": 12345678.5, "a": 3.0, "n": 10, "t": true, "s": "true", "e": "",'
    ' "x": null, "nested": {"b": [1, "\\u00e9", false], "a": null},'
    ' "text": " say \\"so\\",\\r\\n\\\\ "}]',
    "keys.json": '[{"b": 1, "a": 2}, {"a": 3, "b": 4}, {"a": 5, "extra": 6}, {}, {"b": 1, "a": 2}]',
    "one column.json": json.dumps(
        [{"a": ""}, {"a": None}, {"a": "x" * 200_000}], indent=2
    ),
    "_hidden: [odd] 100%.json": '﻿[{"a": 1}]\n',
    "no keys.json": '[{}, {"a": 1}]',
    "empty array.json": " [ ] ",
    "cut off.json": '[{"a": 1}, {"a": 2}, {"a": 3}, {"a',
    "trailing comma.json": '[{"a": 1}, {"a": 2}, {"a": 3},          ]',
    "trailing text.json": '[{"a": 1}, {"a": 2}], [{"a": 3}, {"a": 4}]',
    "not all objects.json": '[{"a": 1}, {"a": 2}, {"a": 3}, 4]',
    "not a number.json": '[{"a": NaN}]',
    "object.json": '{"a": {"x": 1}, "b": {"x": 2}, "c": {"x": 3}}',
    "nothing.json": "",
}


def make_edge_case_texts(count):
    """Generate strings of quotes, escapes and delimiters that expose incorrect splitting."""
    rng = random.Random(5)
    return [
        "".join(rng.choices('"\\,;\n{}[]_é ', k=rng.randint(0, 25)))
        for _ in range(count)
    ]


def make_edge_case_csv(count):
    escaped = (
        text.replace("\\", "\\\\").replace('"', '\\"')
        for text in make_edge_case_texts(count)
    )
    return "text;size;n\n" + "".join(
        f'"{text}";{n}" wide;{n}\n' for n, text in enumerate(escaped)
    )


def make_edge_case_json(count):
    texts = enumerate(make_edge_case_texts(count))
    return json.dumps([{"n": n, "in": [{text: text}], "t": text} for n, text in texts])


@pytest.fixture
def short_pages(monkeypatch):
    monkeypatch.setattr(landing, "PAGE_ENTRIES", 6)


def test_listing_is_in_case_folded_order(spark, as_if_large, tmp_path, short_pages):
    names = [
        "b",
        "B",
        "a 1",
        "_x",
        ".y",
        "Straße",
        "STRASSF",
        "strassd",
        "sub/deep/f",
        "sub/f",
    ]
    files = {name: "é" * size for size, name in enumerate(names)}
    listing_df = list_folder(spark, write_files(tmp_path / "with space", files))
    assert_same_rows(collect_rows(listing_df), brute_force.expected_listing(files))


def test_csv_schema_is_inferred_per_file(spark, tmp_path, short_pages):
    files = CSV_FILES | OTHER_FILES | {"confusing.csv": make_edge_case_csv(60)}
    folder = write_files(tmp_path, files)
    input_mtimes = get_file_mtimes(folder)
    profile_df = convert_csv_folder(spark, folder).profile()
    assert_same_rows(collect_rows(profile_df), brute_force.expected_csv_profile(files))
    assert input_mtimes.items() <= get_file_mtimes(folder).items()

    types = [dtype for _, dtype in spark.read.parquet(f"{folder}/kinds.parquet").dtypes]
    assert types == [
        "bigint",
        "decimal(38,0)",
        "double",
        "date",
        "boolean",
        *["string"] * 4,
    ]
    texts_df = (
        spark.read.parquet(f"{folder}/confusing.parquet").orderBy("n").select("text")
    )
    assert collect_rows(texts_df) == [
        (text or None,) for text in make_edge_case_texts(60)
    ]


def test_empty_and_duplicate_headers_are_renamed(spark, tmp_path):
    convert_csv_folder(spark, write_files(tmp_path, {"x.csv": "a;;A;\n1;2;3;4\n"}))
    assert spark.read.parquet(f"{tmp_path}/x.parquet").columns == [
        "a0",
        "_c1",
        "A2",
        "_c3",
    ]


def test_json_conversion_preserves_keys_values_and_order(spark, tmp_path, short_pages):
    files = JSON_FILES | OTHER_FILES | {"confusing.json": make_edge_case_json(60)}
    folder = write_files(tmp_path, files)
    input_mtimes = get_file_mtimes(folder)
    conversion = convert_json_folder(spark, folder)
    assert_same_rows(
        collect_rows(conversion.cells()), brute_force.expected_json_cells(files)
    )
    expected_log = list(brute_force.expected_json_log(files))
    assert_same_rows(collect_rows(conversion.log), expected_log)
    assert {path.name for path in tmp_path.glob("*.json.csv")} == {
        row[2] for row in expected_log if row[2]
    }
    assert input_mtimes.items() <= get_file_mtimes(folder).items()


@pytest.mark.parametrize("step", [1, 11])
def test_json_parsing_is_independent_of_chunk_size(step):
    for text in [*JSON_FILES.values(), make_edge_case_json(60)]:
        try:
            records = list(read_objects(io.StringIO(text.removeprefix("\ufeff")), step))
        except ValueError:
            records = None
        assert records == brute_force.parse_json_records(text)


@pytest.mark.parametrize("start", ['{"data": [', '[{"a": 1 2}, '])
def test_large_invalid_json_fails_fast(start):
    stream = io.StringIO(start + '{"a": 1}, ' * 100_000)
    with pytest.raises(ValueError):
        list(read_objects(stream, 100))
    assert stream.tell() == 100


def convert_csv_and_json(spark, folder, files):
    write_files(folder, files)
    convert_json_folder(spark, str(folder))
    convert_csv_folder(spark, str(folder))


def test_rerun_overwrites_outputs_and_removes_outputs_of_emptied_files(spark, tmp_path):
    large_contents = {"csv": make_edge_case_csv(100), "json": make_edge_case_json(100)}
    convert_csv_and_json(
        spark,
        tmp_path,
        {
            f"{stem}.{ext}": large_contents[ext]
            for stem in "xy"
            for ext in large_contents
        },
    )
    stale_staging_files = {
        f".converting-{suffix}/file_no=0/part-0": "half" for suffix in ("csv-0", "json")
    }
    changed_files = {
        "x.csv": make_edge_case_csv(3),
        "x.json": make_edge_case_json(3),
        "y.csv": "",
        "y.json": "[]",
    }
    convert_csv_and_json(spark, tmp_path, stale_staging_files | changed_files)
    assert sorted(os.listdir(tmp_path)) == sorted(
        [*changed_files, "x.parquet", "x.json.csv"]
    )
    assert spark.read.parquet(f"{tmp_path}/x.parquet").count() == 3
    csv_df = spark.read.csv(
        f"{tmp_path}/x.json.csv", header=True, multiLine=True, escape='"'
    )
    assert [row.n for row in csv_df.collect()] == ["0", "1", "2"]


def test_regular_files_at_output_paths_are_backed_up_and_replaced(spark, tmp_path):
    existing_files = {"a.parquet": "earlier", "a.json.csv": "earlier"}
    convert_csv_and_json(
        spark, tmp_path, {"a.csv": "x\n1\n", "a.json": '[{"x": 2}]', **existing_files}
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/a.parquet")) == [(1,)]
    assert collect_rows(spark.read.csv(f"{tmp_path}/a.json.csv", header=True)) == [
        ("2",)
    ]
    assert [path.read_text() for path in tmp_path.glob(".*.replaced-*")] == [
        "earlier"
    ] * 2


def test_task_retries_do_not_reject_files(spark, tmp_path):
    class FlakyFolder(LandingFolder):
        def open(self, name):
            if TaskContext.get().attemptNumber() == 0:
                raise PermissionError("the store is away")
            return super().open(name)

    files = {"a.json": make_edge_case_json(5), "b.json": make_edge_case_json(9)}
    conversion = convert_json_files(
        spark, FlakyFolder.at(spark, write_files(tmp_path, files)), files
    )
    assert_same_rows(
        collect_rows(conversion.cells()), brute_force.expected_json_cells(files)
    )
    assert_same_rows(collect_rows(conversion.log), brute_force.expected_json_log(files))


def test_small_files_are_distributed_across_tasks_of_one_write(spark, tmp_path):
    convert_json_folder(
        spark, write_files(tmp_path, {f"{n}.json": "[{}]" for n in range(200)})
    )
    part_file_names = [path.name for path in tmp_path.glob("*.json.csv/part-*")]
    assert len(part_file_names) == 200
    assert len(set(part_file_names)) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_no_conversion_stage_launches_a_task_per_file(spark, tmp_path, kind):
    tracker = spark.sparkContext.statusTracker()
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    previous_job_ids = set(tracker.getJobIdsForGroup())
    if kind == "csv":
        folder = write_files(
            tmp_path, {f"{n}.csv": f"a\n{n}\n" for n in range(num_files)}
        )
        result_df = (
            convert_csv_folder(spark, folder).profile().select("output_name", "abs_sum")
        )
        assert dict(collect_rows(result_df)) == {
            f"{n}.parquet": n for n in range(num_files)
        }
    else:
        folder = write_files(
            tmp_path, {f"{n}.json": json.dumps([{"a": n}]) for n in range(num_files)}
        )
        result_df = (
            convert_json_folder(spark, folder).cells().select("output_name", "cell")
        )
        assert dict(collect_rows(result_df)) == {
            f"{n}.json.csv": str(n) for n in range(num_files)
        }
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < num_files / 2


def test_folder_without_matching_files_produces_no_output(spark, tmp_path):
    assert list_folder(spark, str(tmp_path)).collect() == []
    assert convert_csv_folder(spark, str(tmp_path)).profile().collect() == []
    assert convert_json_folder(spark, str(tmp_path)).cells().collect() == []
    assert not list(tmp_path.iterdir())
