"""Helpers for building small test tables. All companies, parties and VAT numbers are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vatloom.sources import schemas

COMPANY = {
    "fiscalyear": "2024",
    "maincompanyname": "Example Works",
    "curcode": "EUR",
    "maintaxregident": "NLZZ000000001",
    "maintaxregistrationcountry": "NL",
}


def make_line(nr, accid, amnttp, amnt, jrntp="S", **overrides):
    fields = {"nr": nr, "accid": accid, "amnttp": amnttp, "amnt": amnt, "jrntp": jrntp}
    return {"trdt": date(2024, 3, 1), "custsupid": "D1", **fields, **overrides}


def make_sale(nr, net=100, **overrides):
    """Return the gross, base and VAT lines for a sale at 21% VAT."""
    vat = Decimal(net) * Decimal("0.21")
    vat_fields = {"vatid": "S21", "vatperc": 21, "vatamnt": vat, "vatamnttp": "C"}
    return [
        make_line(nr, 16000, "D", net + vat, transnr=f"{nr}1", **overrides),
        make_line(nr, 80000, "C", net, transnr=f"{nr}2", **vat_fields | overrides),
        make_line(nr, 15000, "C", vat, transnr=f"{nr}3", **overrides),
    ]


def make_party(custsupid, custsupname=None, custsuptp="C", **overrides):
    return {
        "custsupid": custsupid,
        "custsupname": custsupname,
        "custsuptp": custsuptp,
        **overrides,
    }


def to_arrow(table, rows):
    schema = to_arrow_schema(table.schema)
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, schema)


def make_df(spark, rows, table=schemas.LINES):
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), path)


def write_folder(folder, **rows_by_table):
    """Write all tables to a data folder. Omitted tables are empty, except for the header."""
    rows_by_table.setdefault(schemas.HEADER.name, [COMPANY])
    for table in schemas.TABLES:
        write_table(
            f"{folder}/{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def write_company(layout, name, work_date, lines, **overrides):
    """Write one company's audit file, with master data that identifies the company."""
    control_fields = {"exportid": 1, "firstnr": 1, "lastnr": 9, "linescount": 3}
    rows_by_table = {
        "transaction_lines": lines,
        "company_header": [COMPANY],
        "customer_supplier": [
            make_party("H1", "Example Works"),
            make_party("D1", f"customer of {name}"),
        ],
        "vat_codes": [{"vatid": "S21", "vatdesc": f"code of {name}"}],
        "transactions_total": [
            control_fields | {"totaldebit": 121, "totalcredit": 121}
        ],
        **overrides,
    }
    for table in schemas.TABLES:
        path = layout.input_path(name, work_date, table)
        write_table(path, table, rows_by_table.get(table.name, []))


def write_files(folder, files):
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def read_rows(folder, table=schemas.LINES):
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
