"""Replace outputs by renaming, so readers never see a partial write.

The library only deletes data written during the current run. Output from a previous run is kept
as a hidden sibling backup, `.<name>.replaced-<time>`, until the user deletes it.
"""

import logging
import re
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from vatloom.sources.hadoop import HadoopPath, WorkFolder

log = logging.getLogger(__name__)

# Spark includes the same UUID in every file name produced by a single write.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_DATA_FILE_PATTERN = re.compile(r"([^/=]+=[^/]*/)*(part-[^/]*|[^/]*\.parquet)")
_current_run_write_ids: set[str] = set()


def promote_staged_output(
    spark: SparkSession, staging_path: HadoopPath, output_path: HadoopPath
) -> None:
    """Move any existing output to a backup, then rename `staging_path` to `output_path`.

    The swap is not atomic: `output_path` does not exist between the two renames.
    """
    backup_path = _move_to_backup(output_path)
    try:
        staging_path.move_to(output_path)
    except BaseException:
        if backup_path and not output_path.exists():
            backup_path.move_to(output_path)
        raise
    _clean_up_backup(spark, backup_path)


def restore_backup(output_path: HadoopPath) -> None:
    """Restore the latest backup if an interrupted swap left the output missing."""
    if not output_path.exists():
        names = (entry.name for entry in output_path.parent().entries())
        if backups := [
            name for name in names if name.startswith(_backup_prefix(output_path))
        ]:
            (output_path.parent() / max(backups)).move_to(output_path)


def retire(spark: SparkSession, output_path: HadoopPath) -> None:
    """Unpublish an output, if it exists, with a single rename."""
    _clean_up_backup(spark, _move_to_backup(output_path))


def register_write(folder: HadoopPath) -> HadoopPath:
    """Record `folder` as the output of a single write in the current run, and return it."""
    if write_id := _parse_write_id(next(_list_data_files(folder), "")):
        _current_run_write_ids.add(write_id)
    return folder


def is_replaceable(path: HadoopPath) -> bool:
    """Return whether `path` is missing, a single file, or a directory of only table files."""
    return not path.is_folder() or all(
        map(_DATA_FILE_PATTERN.fullmatch, _list_data_files(path))
    )


def _move_to_backup(output_path: HadoopPath) -> HadoopPath | None:
    if not output_path.exists():
        return None
    backup_path = (
        output_path.parent()
        / f"{_backup_prefix(output_path)}{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    output_path.move_to(backup_path)
    return backup_path


def _backup_prefix(output_path: HadoopPath) -> str:
    return f".{output_path.name}.replaced-"


def _clean_up_backup(spark: SparkSession, backup_path: HadoopPath | None) -> None:
    if backup_path is None:
        return
    write_ids = (
        set(map(_parse_write_id, _list_data_files(backup_path)))
        if backup_path.is_folder()
        else set()
    )
    if write_ids and write_ids <= _current_run_write_ids:
        WorkFolder(spark, str(backup_path)).remove()
    else:
        log.info("an earlier run's output is kept as %s", backup_path)


def _parse_write_id(file_name: str) -> str | None:
    match = _WRITE_ID_PATTERN.search(file_name)
    return match and match[0]


def _list_data_files(folder: HadoopPath) -> Iterator[str]:
    """Recursively yield relative file paths, skipping markers, checksums and temporary files."""
    for entry in folder.entries():
        if entry.name.startswith(("_", ".")):
            continue
        if entry.is_folder:
            yield from (
                f"{entry.name}/{child}"
                for child in _list_data_files(folder / entry.name)
            )
        else:
            yield entry.name
