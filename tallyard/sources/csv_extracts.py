"""Read CSV extracts whose columns vary from file to file."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import with_pushdown_barrier
from tallyard.functions.csv_records import split_record
from tallyard.functions.dates import serial_to_timestamp, text_to_serial
from tallyard.operators.cleaning import drop_phrase_rows, normalize_column
from tallyard.schema import (
    INCIDENT_SHEET,
    SHEET_HEADERS,
    SHEET_COLUMN_NAMES,
    TEXT_COLUMN_INDEX,
)
from tallyard.sources.conform import find_missing_headers, parse_typed_columns
from tallyard.storage.scratch import Workspace, materialize

# Above this total layout size, use a sort-merge join instead of broadcasting the layouts.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_LAYOUT = 250

_RECORD_KEY = ("file_id", "record_no")
_TIMESTAMPS = {
    "start_ts": "start_date",
    "ticket_ts": "ticket_date",
    "end_ts": "end_date",
}


class CsvExtracts:
    """Parser for raw CSV records with ``file_id``, 1-based ``record_no`` and ``record_text``.

    Headers are extracted once. Each is reduced to a compact column layout and joined to its file's
    records, so a large file can be parsed in parallel. Every data record is either accepted or
    rejected with a reason.
    """

    def __init__(self, records: DataFrame):
        self._records = records
        self._expected = F.lit(list(SHEET_HEADERS))
        header_names = split_record(F.regexp_replace("record_text", r"\A\x{FEFF}", ""))
        header_records = records.filter(F.col("record_no") == 1)
        self._headers = materialize(
            header_records.select("file_id", header_names.alias("header"))
        )

    def incidents(
        self, files: DataFrame, file_columns: Sequence[str] = ("report_month",)
    ) -> DataFrame:
        """Return the accepted records as typed incidents with normalised text.

        ``file_columns`` are joined from ``files`` and are null for unmatched files. ``extras``
        holds the values of unexpected columns as ``header=value``.
        """
        extra_values = F.transform(
            "extra_columns",
            lambda extra: F.concat(
                extra["name"], F.lit("="), _field_at(extra["position"])
            ),
        )
        return (
            self._accepted(self._layouts_with(files, file_columns))
            .withColumn("extras", F.array_compact(extra_values))
            .select(*_RECORD_KEY, *file_columns, *SHEET_COLUMN_NAMES, "extras")
            .withColumns(parse_typed_columns(INCIDENT_SHEET))
            .transform(normalize_column)
        )

    def faults(self) -> DataFrame:
        """One row per rejected record (``column_name`` '*') and per value that cannot be read."""
        return _faults(self._parsed(self._layouts))

    def incidents_and_faults(
        self, files: DataFrame, file_columns: Sequence[str], workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``incidents`` (without ``extras``) and ``faults``, parsing the records once."""
        parsed_df = workspace.store(
            self._parsed(self._layouts_with(files, file_columns), file_columns)
        )
        accepted_df = parsed_df.filter(F.col("rejection").isNull())
        incidents = accepted_df.select(*_RECORD_KEY, *file_columns, *SHEET_COLUMN_NAMES)
        return normalize_column(incidents), _faults(parsed_df)

    def dates(self) -> DataFrame:
        """Parse each accepted record's three dates, in serial or text format, into timestamps."""
        timestamps = [
            serial_to_timestamp(date).alias(name) for name, date in _TIMESTAMPS.items()
        ]
        return (
            self._accepted(self._layouts)
            .withColumns({date: text_to_serial(date) for date in _TIMESTAMPS.values()})
            .select(*_RECORD_KEY, *timestamps)
        )

    def unlocked_messages(self) -> DataFrame:
        """Return the raw message text of accepted records, excluding lock messages.

        ``resolved_by`` shows how the text column was resolved: by header 'name', by falling back
        to its default 'position', or 'none'.
        """
        has_text_header = F.col("positions")[TEXT_COLUMN_INDEX] >= 0
        resolved_by = F.when(has_text_header, "name").when(
            F.col("width") > TEXT_COLUMN_INDEX, "position"
        )
        text = F.when(has_text_header, F.col("work_item_text")).otherwise(
            _field_at(F.lit(TEXT_COLUMN_INDEX))
        )
        messages = self._accepted(self._layouts).select(
            *_RECORD_KEY,
            resolved_by.otherwise("none").alias("resolved_by"),
            text.alias("work_item_text"),
        )
        return drop_phrase_rows(messages)

    def header_report(self, files: DataFrame) -> DataFrame:
        """Classify each file's expected and actual headers as 'found', 'missing' or 'extra'."""
        name = F.col("name")
        header_names = F.col("header")
        column_name = F.get(
            F.lit(list(SHEET_COLUMN_NAMES)), _array_index(self._expected, name)
        )
        occurrences = F.size(header_names) - F.size(F.array_remove(header_names, name))
        status = F.when(column_name.isNull(), "extra").when(occurrences > 0, "found")
        return (
            self._headers_of(files)
            .withColumn("name", F.explode(F.array_union(self._expected, header_names)))
            .select(
                "file_id",
                name.alias("header"),
                status.otherwise("missing").alias("status"),
                column_name.alias("column_name"),
                F.when(occurrences > 0, _array_index(header_names, name)).alias(
                    "header_position"
                ),
                occurrences.alias("occurrences"),
            )
        )

    def missing_headers(self, files: DataFrame) -> DataFrame:
        """Add a ``missing_headers`` column listing the expected headers each file lacks."""
        file_headers = self._headers_of(files)
        return file_headers.withColumn(
            "missing_headers", find_missing_headers("header")
        ).drop("header")

    def incomplete_headers(self, files: DataFrame) -> DataFrame:
        """Return only the files that lack expected columns, with their ``missing_headers``."""
        return (
            self.missing_headers(files)
            .select("file_id", "file_name", "missing_headers")
            .filter(F.size("missing_headers") > 0)
        )

    def _headers_of(self, files: DataFrame) -> DataFrame:
        """Join each file to its header names, empty if the header is missing or badly quoted."""
        file_headers = files.join(
            self._headers.hint(self._join_strategy), "file_id", "left"
        )
        return file_headers.withColumn("header", F.coalesce("header", F.array()))

    @cached_property
    def _layouts(self) -> DataFrame:
        """Each file's column count (``width``), sheet column ``positions`` and extra columns."""
        indexed_headers = F.transform(
            "header",
            lambda name, index: F.struct(name.alias("name"), index.alias("position")),
        )
        extras = F.filter(
            indexed_headers, lambda column: ~column["name"].isin("", *SHEET_HEADERS)
        )
        positions = F.transform(
            self._expected, lambda name: _array_index(F.col("header"), name)
        )
        return self._headers.select(
            "file_id",
            F.array_size("header").alias("width"),
            positions.alias("positions"),
            extras.alias("extra_columns"),
        )

    @cached_property
    def _join_strategy(self) -> str:
        """The join hint, chosen from the uncompressed size of the headers.

        Headers compress too well for their on-disk size to be a reliable estimate.
        """
        size_expr = F.sum(
            F.octet_length(F.concat_ws(",", "header")) + _BYTES_PER_LAYOUT
        )
        (total_bytes,) = self._headers.agg(size_expr).first()
        return "broadcast" if (total_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"

    def _layouts_with(self, files: DataFrame, file_columns: Sequence[str]) -> DataFrame:
        return self._layouts.join(
            files.select("file_id", *file_columns), "file_id", "left"
        )

    def _parsed(
        self, layouts: DataFrame, file_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse all data records, keeping the raw text of rejected records and invalid values."""
        typed_cols = parse_typed_columns(INCIDENT_SHEET)
        output_cols = (*_RECORD_KEY, *file_columns, *SHEET_COLUMN_NAMES)
        rejected_text = F.when(
            F.col("rejection").isNotNull(), F.col("record_text")
        ).alias("rejected")
        raw_cols = [F.col(name).alias(f"raw_{name}") for name in typed_cols]
        invalid_values = {
            f"raw_{n}": F.when(F.col(n).isNull(), F.col(f"raw_{n}")) for n in typed_cols
        }
        return (
            self._split(layouts)
            .select(*output_cols, "rejection", rejected_text, *raw_cols)
            .withColumns(typed_cols)
            .withColumns(invalid_values)
        )

    def _split(self, layouts: DataFrame) -> DataFrame:
        """Join data records to their layout, split them into columns and set any ``rejection``."""
        rejection = (
            F.when(F.col("width").isNull(), "no_header")
            .when(F.col("record_text") == "", "blank")
            .when(F.col("fields").isNull(), "bad_quoting")
            .when(F.size("fields") != F.col("width"), "field_count")
        )
        field_exprs = [
            f"get(aligned, {index}) AS {name}"
            for index, name in enumerate(SHEET_COLUMN_NAMES)
        ]
        return (
            self._records.filter(F.col("record_no") > 1)
            .join(layouts.hint(self._join_strategy), "file_id", "left")
            .withColumn("fields", with_pushdown_barrier(split_record("record_text")))
            .withColumns(
                {"rejection": rejection, "aligned": F.transform("positions", _field_at)}
            )
            .selectExpr("*", *field_exprs)
        )

    def _accepted(self, layouts: DataFrame) -> DataFrame:
        return self._split(layouts).filter(F.col("rejection").isNull())


def _array_index(names: Column, name: Column) -> Column:
    """Return the 0-based index of the first occurrence of ``name``, or -1 if not found."""
    return F.array_position(names, name).cast("int") - 1


def _field_at(position: Column) -> Column:
    return F.nullif(F.get("fields", position), F.lit(""))


def _faults(parsed_df: DataFrame) -> DataFrame:
    value_errors = (
        _error_struct(n, F.lit("bad_value"), f"raw_{n}")
        for n in parse_typed_columns(INCIDENT_SHEET)
    )
    record_error = F.array(_error_struct("*", F.col("rejection"), "rejected"))
    errors = F.when(F.col("rejection").isNull(), F.array(*value_errors)).otherwise(
        record_error
    )
    return parsed_df.select(*_RECORD_KEY, F.inline(errors)).filter(
        F.col("raw_value").isNotNull()
    )


def _error_struct(column_name: str, reason: Column, raw_value_col: str) -> Column:
    return F.struct(
        F.lit(column_name).alias("column_name"),
        reason.alias("reason"),
        F.col(raw_value_col).alias("raw_value"),
    )
