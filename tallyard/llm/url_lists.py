"""Point-in-time URL filtering against blocklists and allowlists.

A site that is spam today may have been legitimate when it was crawled, and vice versa. Timestamped
list entries are therefore converted to validity intervals, and an as-of join evaluates each capture
against the entries in effect at fetch time. No step needs a Python worker.

A rule is a host with an optional path. It matches subdomains and subpaths on label and segment
boundaries: ``example.org/a`` matches ``www.example.org/a/b`` but not ``example.org/ab``. Scheme,
user, port, query, fragment, empty segments and the host's case and trailing dot are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.common.rows import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyard.operators.lookups import same_key
from tallyard.operators.ordering import with_next_row
from tallyard.storage.scratch import materialize

# Entry actions in ascending precedence, which breaks ties for the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# A rule's history is bucketed into epochs of about this many intervals. A capture joins to just one.
INTERVALS_PER_EPOCH = 8

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert entries (``rule``, ``action``, ``listed_at``, optional ``expires_at``) to intervals.

    A ``block`` or ``allow`` is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``valid_to`` is the earlier of the rule's next entry and the entry's own expiry, or null if there
    is neither. Entries are deduplicated, keeping the latest expiry. Entries without a host, a date
    or a known action are dropped.
    """
    expiry = F.col("expires_at") if "expires_at" in entries_df.columns else F.lit(None)
    precedence = F.struct(
        "rank", F.col("expires_at").isNull().alias("lasting"), "expires_at"
    )
    events_df = (
        entries_df.select(
            _host_labels(F.col("rule")).alias("labels"),
            _path_segments(F.col("rule")).alias("segments"),
            F.col("listed_at").try_cast("timestamp").alias("valid_from"),
            expiry.try_cast("timestamp").alias("expires_at"),
            F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
            .cast("int")
            .alias("rank"),
        )
        .filter("size(labels) > 0 AND valid_from IS NOT NULL AND rank > 0")
        .groupBy(
            _build_rule_key(F.col("labels"), F.col("segments")).alias("rule"),
            "valid_from",
        )
        .agg(F.max(precedence).alias("decisive"))
        .select("rule", "valid_from", "decisive.rank", "decisive.expires_at")
    )
    return (
        with_next_row(events_df, ["rule"], ["valid_from"])
        .select(
            "rule",
            F.element_at(F.lit(list(ACTIONS)), F.col("rank")).alias("action"),
            "valid_from",
            F.least("next.valid_from", "expires_at").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_url_rules(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add ``rule``, ``action``, ``valid_from``, ``valid_to`` and ``kept`` to every capture.

    Captures need ``url`` and ``fetched_at`` columns. Of the matching rules in effect at fetch time,
    the most specific applies: longest host first, then longest path. A capture is kept unless that
    rule blocks it. A capture with no matching rule, no host or no timestamp is kept, with nulls in
    the other output columns.

    Duplicate captures each get the same result. Input columns with the same name as an output
    column are overwritten, and empty input produces empty output. Adaptive query execution handles
    skew from hot hosts, and long URLs are expanded only to the depth of the deepest rule.
    """
    packed_df = pack_passthrough_columns(
        captures_df, url=F.col("url"), at=F.col("fetched_at").try_cast("timestamp")
    )
    intervals_df = materialize(validity_intervals(entries_df))
    fetches_df = packed_df.select("url", "at").dropna().distinct()
    rule_match = F.struct("specificity", *intervals_df.columns)
    best_matches_df = (
        _as_of_join(_expand_candidate_rules(fetches_df, intervals_df), intervals_df)
        .groupBy(F.col("url").alias("judged_url"), F.col("at").alias("judged_at"))
        .agg(F.max(rule_match).alias("verdict"))
    )
    join_condition = same_key("url", "judged_url") & (F.col("at") == F.col("judged_at"))
    output_columns = {name: F.col("verdict")[name] for name in intervals_df.columns}
    is_kept = ~output_columns["action"].eqNullSafe("block")
    return unpack_passthrough_columns(
        packed_df.join(best_matches_df, join_condition, "left"),
        {**output_columns, "kept": is_kept},
    )


def _expand_candidate_rules(
    fetches_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Explode each fetch into one row per ``rule`` that could match it, with its ``specificity``."""
    max_labels, max_segments = intervals_df.select(
        F.max(F.size(_host_labels(F.col("rule")))),
        F.max(F.size(_path_segments(F.col("rule")))),
    ).first()
    labels = F.col("labels")
    segments = F.col("segments")
    host_depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels or 1)))
    path_depths = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments or 0))
    )
    host_suffix = F.slice(labels, -F.col("host_depth"), F.col("host_depth"))
    return (
        fetches_df.withColumns(
            {
                "labels": _host_labels(F.col("url")),
                "segments": _path_segments(F.col("url")),
            }
        )
        .withColumn("host_depth", F.explode(F.when(F.size(labels) > 0, host_depths)))
        .withColumn("path_depth", F.explode(path_depths))
        .select(
            "url",
            "at",
            _build_rule_key(
                host_suffix, F.slice(segments, 1, F.col("path_depth"))
            ).alias("rule"),
            F.struct("host_depth", "path_depth").alias("specificity"),
        )
    )


def _as_of_join(lookups_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Inner join each lookup (``rule``, ``at``) to the rule's interval containing that timestamp.

    The join key includes an epoch bucket, because joining on the rule alone would compare every
    fetch of a hot host against the rule's entire history.
    """
    start_micros = F.unix_micros("valid_from")
    n_epochs = F.ceil(F.count("*") / INTERVALS_PER_EPOCH)
    epoch_params_df = materialize(
        intervals_df.groupBy("rule").agg(
            F.min(start_micros).alias("origin"),
            ((F.max(start_micros) - F.min(start_micros)) / n_epochs + 1).alias(
                "epoch_length"
            ),
            (n_epochs - 1).alias("last_epoch"),
        )
    )

    def to_epoch_index(timestamp_col: str) -> Column:
        """Return a timestamp's epoch. Null (open-ended) maps to the last, as ``least`` skips nulls."""
        elapsed = F.unix_micros(timestamp_col) - F.col("origin")
        return F.least(F.floor(elapsed / F.col("epoch_length")), F.col("last_epoch"))

    spanned_epochs = F.explode(
        F.sequence(to_epoch_index("valid_from"), to_epoch_index("valid_to"))
    ).alias("epoch")
    bucketed_lookups_df = lookups_df.join(epoch_params_df, "rule").select(
        *lookups_df.columns, to_epoch_index("at").alias("epoch")
    )
    return bucketed_lookups_df.join(
        intervals_df.join(epoch_params_df, "rule").select(
            *intervals_df.columns, spanned_epochs
        ),
        ["rule", "epoch"],
    ).filter("valid_from <= at AND (valid_to IS NULL OR at < valid_to)")


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
