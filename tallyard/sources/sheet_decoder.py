"""Executor-side workbook decoding: map cells to columns by header and emit Arrow batches.

This module is pickled by value for the executors, so ``xlsx`` is the only package module that it
may import.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, islice

import pyarrow as pa

from tallyard.sources.xlsx import (
    Cells,
    MissingSheetError,
    UnreadableWorkbookError,
    iter_sheet_rows,
)

ACCEPTED = "ok"

_ROWS_PER_BATCH = 10_000


class SheetDecoder:
    """Decodes each workbook into its data rows, followed by a status row with a null ``row_no``."""

    def __init__(
        self,
        sheet_name: str | None,
        headers: Mapping[str, str],
        required: Sequence[str],
    ):
        self._sheet_name = sheet_name
        self._headers = headers
        self._required = [headers[name] for name in required]

    def output_ddl(self) -> str:
        """Return the DDL for the columns that decoding appends to the file metadata columns."""
        cells_ddl = ", ".join(f"{name} string" for name in self._headers)
        status_ddl = (
            "status string, reason string, data_rows bigint, header array<string>"
        )
        return f"row_no bigint, {cells_ddl}, extras array<string>, {status_ddl}"

    def decode(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Decode batches of workbooks into record batches with the given ``schema``."""
        for batch in batches:
            for file_info in batch.to_pylist():
                content = file_info.pop("content")
                try:
                    # Buffer the whole sheet so that a corrupt file emits no partial rows.
                    yield from list(self._decode_sheet(schema, file_info, content))
                except MissingSheetError as error:
                    yield _rejection_batch(schema, file_info, "no_sheet", str(error))
                except UnreadableWorkbookError as error:
                    yield _rejection_batch(schema, file_info, "unreadable", str(error))

    def _decode_sheet(
        self, schema: pa.Schema, file_info: dict, content: bytes
    ) -> Iterator[pa.RecordBatch]:
        header, rows = _split_header(iter_sheet_rows(content, self._sheet_name))
        found_headers = list(header.values())
        if missing_headers := [
            name for name in self._required if name not in found_headers
        ]:
            reason = (
                f"required columns {missing_headers} are missing; found {found_headers}"
            )
            yield _rejection_batch(schema, file_info, "missing_column", reason)
            return

        first_index = {name: i for i, name in reversed(header.items())}
        column_indexes = {
            name: first_index.get(label) for name, label in self._headers.items()
        }
        extra_columns = {
            i: name for i, name in header.items() if name not in self._headers.values()
        }
        records, row_count = [], 0
        for row_count, (row_no, cells) in enumerate(rows, 1):
            record = {name: cells.get(i) for name, i in column_indexes.items()}
            extras = [
                f"{name}={cells[i]}" for i, name in extra_columns.items() if i in cells
            ]
            record.update(file_info, row_no=row_no, extras=extras)
            records.append(record)
            if len(records) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records = []
        status_row = {
            **file_info,
            "status": ACCEPTED,
            "data_rows": row_count,
            "header": found_headers,
        }
        yield pa.RecordBatch.from_pylist([*records, status_row], schema)


def _split_header(
    rows: Iterator[tuple[int, Cells]],
) -> tuple[Cells, Iterator[tuple[int, Cells]]]:
    """Return the header (row 1 in column order, or empty if that row is blank) and data rows."""
    head = list(islice(rows, 1))
    if head and head[0][0] == 1:
        return dict(sorted(head[0][1].items())), rows
    return {}, chain(head, rows)


def _rejection_batch(
    schema: pa.Schema, file_info: dict, status: str, reason: str
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{**file_info, "status": status, "reason": reason}], schema
    )
