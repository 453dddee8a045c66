"""Storage layout for a company's audit files and outputs."""

import re
from dataclasses import dataclass
from datetime import date

from vatloom.sources.schemas import TableDefinition
from vatloom.sources.tables import InputError

_FOLDER_NAME_PATTERN = re.compile(r"\w[\w .&-]*")


@dataclass(frozen=True)
class Layout:
    """Input and output path templates.

    `source` is the path of an input table. It may use {folder_name}, {work_date}, and {table.name} or
    {table.export_name}. `target` is the output folder and may use {folder_name} and {upload_date}.
    """

    source: str
    target: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        """Return the default layout: silver and gold layers per company, with a folder per date."""
        root = root.rstrip("/")
        return cls(
            source=root
            + "/silver_{folder_name}/source/{work_date}/{folder_name}{table.export_name}.parquet",
            target=root + "/gold_{folder_name}/source/{upload_date}",
        )

    def input_path(
        self, folder_name: str, work_date: date, table: TableDefinition
    ) -> str:
        return self.source.format(
            folder_name=_validate_folder_name(folder_name),
            work_date=work_date,
            table=table,
        )

    def output_folder(self, folder_name: str, upload_date: date) -> str:
        return self.target.format(
            folder_name=_validate_folder_name(folder_name), upload_date=upload_date
        )


def output_name(folder_name: str, upload_date: date) -> str:
    """Return the name of a published VAT table. The CSV export appends `.csv` to it."""
    return f"VAT_Table_Output_{upload_date}_{folder_name}"


def _validate_folder_name(folder_name: str) -> str:
    if not _FOLDER_NAME_PATTERN.fullmatch(folder_name):
        raise InputError(f"{folder_name!r} is not a plain folder name")
    return folder_name
