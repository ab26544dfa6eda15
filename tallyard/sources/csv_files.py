"""Split CSV files into numbered records without requiring one task to read a whole file.

Quoted fields may contain line breaks, which normally makes a file non-splittable. This module
reads file splits as plain lines instead. Only a line with an odd number of quotes can start or end
a multiline record, so the line numbers of those few lines determine which lines to merge.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.csv_records import is_validly_quoted
from tallyard.operators.ordering import with_next_row, with_running_total
from tallyard.sources.deliveries import as_deliveries, validate_file_extensions, file_id
from tallyard.storage.scratch import materialize

_CSV_READ_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]{,.[gG][zZ],.[bB][zZ]2}",
    "recursiveFileLookup": True,
}
_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


def read_csv_files(
    spark: SparkSession, paths: str | list[str], report_month: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the CSV files at ``paths`` and return DataFrames of file metadata and raw records.

    ``record_no`` is the record's starting line number. A record may span any number of lines, and
    an unterminated quote corrupts only its own line. Raises an error if a path does not exist or
    points to a file with an unsupported extension.
    """
    validate_file_extensions(spark, paths, _CSV_EXTENSIONS)
    files = as_deliveries(
        spark.read.load(paths, "binaryFile", **_CSV_READ_OPTIONS), report_month
    )
    lines = _read_numbered_lines(spark, paths)
    tagged_lines = lines.join(
        materialize(_find_multiline_records(lines)), ["file_id", "line_no"], "left"
    )
    single_line_records = tagged_lines.filter(F.col("first_line").isNull()).select(
        "file_id", "line_no", "text"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    multiline_groups = tagged_lines.dropna(subset="first_line").groupBy(
        "file_id", "first_line"
    )
    records = single_line_records.union(
        multiline_groups.agg(F.array_join(sorted_lines, "\n"))
    )
    return files.drop("content"), records.select(
        "file_id",
        F.col("line_no").alias("record_no"),
        _strip_carriage_return(F.col("text")).alias("record_text"),
    )


def _read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line as ``file_id``, ``line_no`` and ``text``, preserving carriage returns."""
    raw_df = spark.read.text(paths, lineSep="\n", **_CSV_READ_OPTIONS)
    lines = materialize(
        raw_df.select(
            file_id().alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("text"),
        )
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    block_offsets = (
        lines.groupBy("file_id", "block")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_id", "block", (last_line_no - F.col("last_serial")).alias("shift")
        )
    )
    return lines.join(materialize(block_offsets), ["file_id", "block"]).select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "text"
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a validly quoted multiline record to the record's ``first_line``.

    Quoting is validated per line, so the text between two stray quotes is never aggregated.
    """
    text = _strip_carriage_return(F.col("text"))
    quote = F.lit('"')
    has_odd_quotes = F.regexp_count("text", quote) % 2 == 1
    odd_quote_lines = lines.filter(has_odd_quotes).select(
        "file_id",
        F.col("line_no").alias("first_line"),
        is_validly_quoted(F.concat(text, quote)).alias("opens"),
        is_validly_quoted(F.concat(quote, text)).alias("closes"),
    )
    line_no = F.explode(F.sequence("first_line", "last_line")).alias("line_no")
    candidate_lines = materialize(
        _pair_quote_lines(odd_quote_lines).select("file_id", "first_line", line_no)
    )
    is_valid_continuation = is_validly_quoted(F.concat(quote, "text", quote))
    invalid_lines = lines.filter(
        F.col("text").contains(quote) & ~has_odd_quotes & ~is_valid_continuation
    )
    invalid_records = (
        candidate_lines.join(invalid_lines, ["file_id", "line_no"], "left_semi")
        .drop("line_no")
        .distinct()
    )
    return candidate_lines.join(invalid_records, ["file_id", "first_line"], "left_anti")


def _pair_quote_lines(odd_quote_lines: DataFrame) -> DataFrame:
    """Pair each line that opens a quote with the next odd-quote line, if that line closes it."""
    pairs = materialize(
        with_next_row(odd_quote_lines, ["file_id"], ["first_line"])
        .filter("opens AND next.closes")
        .withColumn("unsure", F.col("closes") | F.col("next.opens"))
        .selectExpr("file_id", "first_line", "next.first_line AS last_line", "unsure")
    )
    unambiguous, ambiguous = (
        pairs.filter(condition).drop("unsure") for condition in ("NOT unsure", "unsure")
    )
    return (
        unambiguous
        if ambiguous.isEmpty()
        else unambiguous.union(_drop_overlapping_pairs(ambiguous))
    )


def _drop_overlapping_pairs(pairs: DataFrame) -> DataFrame:
    """Keep every other pair in each chain of overlapping pairs, starting with the first.

    Pairs overlap in the rare case that a line could both end one record and start another.
    """
    ends_chain = ~F.col("next.first_line").eqNullSafe(F.col("last_line"))
    flagged_pairs = with_next_row(pairs, ["file_id"], ["first_line"]).select(
        *pairs.columns, ends_chain.cast("int").alias("ends_chain")
    )
    chained_pairs = with_running_total(
        flagged_pairs, ["file_id"], ["first_line"], "ends_chain"
    ).withColumn("chain", F.col("running_total") - F.col("ends_chain"))
    chain_starts = chained_pairs.groupBy("file_id", "chain").agg(
        F.min("place").alias("head")
    )
    joined_df = chained_pairs.join(materialize(chain_starts), ["file_id", "chain"])
    return joined_df.filter("(place - head) % 2 = 0").select(*pairs.columns)


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
