"""Brute-force reference implementations for logic that can't be expressed in SQL."""

import json
import re
from datetime import date

TRADE_ACCOUNTS = {16000, 16001, 36000, 36001, 38360}


def is_base(accid):
    return accid is not None and (
        accid < 14999 or (accid > 15999 and accid not in TRADE_ACCOUNTS)
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_reversal_pairs(lines):
    gross_totals = {}
    for row in lines:
        if row["jrntp"] in ("P", "S") and row["accid"] in TRADE_ACCOUNTS:
            if row["custsupid"] is not None:
                sign = {"D": 1, "C": -1}.get(row["amnttp"], 0) * (
                    1 if row["jrntp"] == "S" else -1
                )
                key = row["nr"], row["jrntp"], row["custsupid"]
                gross_totals[key] = gross_totals.get(key, 0) + sign * (row["amnt"] or 0)
    unmatched = {}
    for (nr, jrntp, custsupid), gross in sorted(gross_totals.items()):
        candidates = unmatched.setdefault((jrntp, custsupid, abs(gross)), [])
        if gross > 0:
            candidates.append(nr)
        elif gross < 0:
            yield nr, jrntp, custsupid, gross, candidates.pop() if candidates else None


def parse_json_records(text):
    """Parse a JSON array of objects. Return None if it is malformed or has any other structure."""
    try:
        records = json.loads(text.removeprefix("﻿"), parse_constant=int)
    except ValueError:
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return records if is_valid else None


def expected_json_log(files):
    for name, text in _get_top_level_files(files, ".json"):
        records = parse_json_records(text)
        if records:
            yield name, "converted", name + ".csv", len(records), ",".join(records[0])
        else:
            yield name, "rejected" if records is None else "empty", None, 0, None


def expected_json_cells(files):
    for name, text in _get_top_level_files(files, ".json"):
        records = parse_json_records(text) or []
        for record_no, record in enumerate(records, 1):
            for column_no, key in enumerate(records[0], 1):
                value = record.get(key)
                if isinstance(value, dict | list):
                    value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
                cell = None if value is None or value == "" else str(value)
                yield name + ".csv", record_no, column_no, key, cell


def parse_csv_records(text):
    records = []
    fields = []
    field = None
    in_quotes = False
    position = 0
    text = text.removeprefix("﻿") + "\n"
    while position < len(text):
        char = text[position]
        next_char = text[position + 1 : position + 2]
        position += 1
        if in_quotes and char == "\\" and next_char in '"\\':
            field += next_char
            position += 1
        elif char == '"' and (in_quotes or field is None):
            field, in_quotes = field or "", not in_quotes
        elif in_quotes or char not in ";\r\n":
            field = (field or "") + char
        elif char == ";":
            fields, field = [*fields, field or None], None
        elif char == "\n" and (fields or field is not None):
            records.append([*fields, field or None])
            fields, field = [], None
    return records


def expected_csv_profile(files):
    for name, text in _get_top_level_files(files, ".csv"):
        header, *records = parse_csv_records(text) or [[]]
        for index, column in enumerate(header):
            raw_values = [
                record[index]
                for record in records
                if index < len(record) and record[index]
            ]
            column_type, values = _infer_column_type(raw_values)
            yield (
                name.replace(".csv", ".parquet"),
                index + 1,
                column,
                column_type,
                len(records),
                len(records) - len(values),
                len(set(values)),
                (
                    float(sum(map(abs, values)))
                    if column_type in ("integer", "fractional")
                    else None
                ),
                sum(map(len, values)) if column_type == "text" else None,
            )


def expected_listing(files):
    sizes = {
        name.split("/")[0]: None if "/" in name else len(text.encode())
        for name, text in files.items()
    }
    for entry_no, name in enumerate(
        sorted(sizes, key=lambda name: (name.casefold(), name)), 1
    ):
        yield name, entry_no, sizes[name] is None, sizes[name]


def _infer_column_type(raw_values):
    for column_type, pattern, convert in [
        ("integer", r"[+-]?[0-9]+", int),
        ("fractional", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", float),
        ("date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
        ("boolean", r"(?i)true|false", str.lower),
    ]:
        if raw_values and all(re.fullmatch(pattern, value) for value in raw_values):
            try:
                return column_type, [convert(value) for value in raw_values]
            except ValueError:
                continue
    return "text", raw_values


def _get_top_level_files(files, suffix):
    return [
        (name, files[name])
        for name in files
        if name.endswith(suffix) and "/" not in name
    ]
