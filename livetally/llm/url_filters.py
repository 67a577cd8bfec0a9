"""Filter URL captures with a point-in-time lookup against a blocklist.

The blocklist is a history of timestamped entries. Each entry is valid until the next entry for the
same target, or until it expires. Only native DataFrame operations are used, with no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livetally.llm.frames import nest_rows, stored, stores_result, unnest_rows
from livetally.operators.changelog import union_all
from livetally.operators.joins import skew_join
from livetally.operators.sequences import scan_by

# Entry actions in ascending precedence, which breaks ties for the same target and timestamp.
ACTIONS = ("remove", "allow", "block")

# Group 1 is the host without user and port, group 2 the path without query and fragment.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/?#]*\]|[^\s:/?#]*)(?::[0-9]*)?((?:/[^?#\s]*)?)(?:[?#\s]|$)"
)

# Each ".." removes the preceding segment, if there is one.
_RESOLVED_SEGMENTS = """if(
    array_contains(segments, '..'),
    aggregate(segments, CAST(array() AS array<string>), (path, step) ->
        if(step = '..', slice(path, 1, greatest(size(path) - 1, 0)), concat(path, array(step)))),
    segments
)"""

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 00:00:00'"

_TARGET_DAY_COLUMNS = ("target", "day")
_TARGET_DAY_JOIN_KEYS = dict(zip(_TARGET_DAY_COLUMNS, _TARGET_DAY_COLUMNS))


def _percent_decode(part: Column) -> Column:
    """Percent-decode a host or path segment if the result is valid text. "/" stays encoded."""
    decoded = F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
    is_valid = ~decoded.contains("\N{REPLACEMENT CHARACTER}")
    return F.when(is_valid, F.replace(decoded, F.lit("/"), F.lit("%2F"))).otherwise(
        part
    )


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add the URL's lowercase host ``labels`` and path ``segments``. Drop rows without a host."""
    host, path = (F.regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2))
    labels = F.array_remove(F.split(F.lower(_percent_decode(host)), r"\."), "")
    segments = F.array_remove(
        F.transform(F.array_remove(F.split(path, "/"), ""), _percent_decode), "."
    )
    parsed = df.withColumns({"labels": labels, "segments": segments}).filter(
        "size(labels) > 0"
    )
    return parsed.withColumn("segments", F.expr(_RESOLVED_SEGMENTS))


def _build_target_key(n_labels: str, n_segments: str) -> str:
    """Build the SQL for a blocklist key from the last host labels and the first path segments."""
    domain = f"array_join(slice(labels, -{n_labels}, {n_labels}), '.')"
    return f"concat_ws('/', {domain}, slice(segments, 1, {n_segments})) AS target"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute each entry's ``valid_from`` (inclusive) and ``valid_to`` (exclusive, or null).

    An entry has a ``pattern``, an ``action`` from ``ACTIONS``, a ``category``, a ``listed_at``
    timestamp and an optional ``expires_at``. A pattern is a domain, which also matches its
    subdomains, and an optional path, which also matches its subpaths. Entries without a host, a
    known action or a timestamp are ignored, and the rest are deduplicated.
    """
    precedence = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    parsed = entries.select(
        "pattern",
        "action",
        "category",
        precedence.alias("precedence"),
        F.col("listed_at").cast("timestamp_ntz").alias("valid_from"),
        F.col("expires_at").cast("timestamp_ntz").alias("expires_at"),
    )
    parsed = _with_url_parts(
        parsed.filter("precedence > 0 AND valid_from IS NOT NULL"), "pattern"
    )
    parsed = parsed.selectExpr(
        _build_target_key("size(labels)", "size(segments)"),
        "valid_from",
        """struct(
            precedence, expires_at IS NULL AS lasting, expires_at, action, category,
            size(labels) AS n_labels, size(segments) AS n_segments
        ) AS entry""",
    )
    changes = parsed.groupBy("target", "valid_from").agg(F.max("entry").alias("entry"))
    changes = changes.selectExpr(
        "target", "valid_from", "date(valid_from) AS day", "entry.*"
    )

    # Look for the next change within the day, then across days, so that no window partition holds
    # the full history of a hot target.
    days = changes.groupBy("target", "day").agg(F.min("valid_from").alias("opens"))
    next_day = F.lead("opens").over(Window.partitionBy("target").orderBy("day"))
    intervals = scan_by(
        changes,
        _TARGET_DAY_COLUMNS,
        ["valid_from"],
        following={"same_day": "valid_from"},
    )
    intervals = skew_join(
        days.withColumn("next_day", next_day), intervals, _TARGET_DAY_JOIN_KEYS
    )
    intervals = intervals.withColumn(
        "valid_to", F.least("expires_at", F.coalesce("same_day", "next_day"))
    )
    is_effective = "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    return intervals.filter(is_effective).select(
        "target",
        "n_labels",
        "n_segments",
        "action",
        "category",
        "valid_from",
        "valid_to",
    )


def _intervals_by_day(intervals: DataFrame, lookups: DataFrame) -> DataFrame:
    """Key intervals by start ``day``, adding the latest prior one for each target and day looked up."""
    by_start_day = intervals.selectExpr(
        "target", "date(valid_from) AS day", "struct(*) AS held"
    )
    last_of_day = by_start_day.groupBy("target", "day").agg(
        F.expr("max_by(held, held.valid_from) AS held")
    )
    lookup_days = (
        lookups.select("target", "day").distinct().withColumn("is_probed", F.lit(True))
    )
    all_days = lookup_days.join(last_of_day, ["target", "day"], "full")
    prior_days = (
        Window.partitionBy("target")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = all_days.withColumn(
        "held", F.last("held", ignorenulls=True).over(prior_days)
    )
    return by_start_day.unionByName(
        filled.filter("is_probed AND held IS NOT NULL").drop("is_probed")
    )


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each lookup to the latest interval for its target and day as of its ``moment``.

    Both inputs are merged in time order and versioned by a running count of interval starts.
    Joining on the version matches a capture to one version of an entry, however many exist.
    """
    starts = intervals.selectExpr("*", "held.valid_from AS moment")
    counters = {"version": "int(held IS NOT NULL)"}
    # Interval starts have a null URL, so they sort before captures with the same timestamp.
    timeline = scan_by(
        union_all([starts, lookups]),
        _TARGET_DAY_COLUMNS,
        ["moment", "url"],
        running=counters,
    )
    timeline = stored(timeline)
    versions = timeline.filter("held IS NOT NULL").drop("moment", "url")
    return (
        timeline.filter("held IS NULL")
        .drop("held")
        .join(versions, [*_TARGET_DAY_COLUMNS, "version"])
    )


@stores_result
def _find_most_specific_entries(fetches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific active entry for each ``url`` and ``moment``, as ``held``."""
    intervals = stored(validity_intervals(entries))
    max_depths = intervals.selectExpr(
        "nvl(max(n_labels), 1)", "nvl(max(n_segments), 0)"
    )
    max_labels, max_segments = max_depths.first()
    # Expand each URL into every target that could match it, up to the blocklist's maximum depth.
    lookups = _with_url_parts(fetches.distinct(), "url").selectExpr(
        "*",
        f"explode(sequence(1, least(size(labels), {max_labels}))) AS n_labels",
        f"explode(sequence(0, least(size(segments), {max_segments}))) AS n_segments",
    )
    lookups = lookups.selectExpr(
        "url",
        "moment",
        "date(moment) AS day",
        _build_target_key("n_labels", "n_segments"),
    )
    targets = stored(intervals.select("target").distinct())
    lookups = stored(lookups.join(targets, "target", "left_semi"))
    matches = _as_of_join(lookups, stored(_intervals_by_day(intervals, lookups)))
    active_matches = matches.filter("(moment < held.valid_to) IS NOT FALSE")
    most_specific = F.max_by("held", F.struct("held.n_labels", "held.n_segments"))
    return active_matches.groupBy("url", "moment").agg(most_specific.alias("held"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` against the blocklist as of its ``fetched_at`` time.

    The active entry with the longest domain, then the longest path, takes precedence. Adds or
    replaces that entry's ``target``, ``category``, ``valid_from`` and ``valid_to``, plus ``verdict``
    (block, allow or unlisted) and ``kept`` (false if blocked). Captures without a timestamp use the
    final state of the blocklist, and captures without a host are unlisted. Duplicate rows are
    preserved. URLs and patterns are percent-decoded and have "." and ".." resolved before
    matching, so neither encoding nor dot segments can bypass an entry.
    """
    fetch_time = F.coalesce(
        F.col("fetched_at").cast("timestamp_ntz"), F.expr(_MAX_TIMESTAMP)
    )
    nested = nest_rows(
        captures, F.col("url").cast("string").alias("url"), fetch_time.alias("moment")
    )
    verdicts = nested.join(
        _find_most_specific_entries(nested.drop("row"), entries),
        ["url", "moment"],
        "left",
    )
    verdicts = verdicts.selectExpr(
        "row",
        "held.*",
        "nvl(held.action, 'unlisted') AS verdict",
        "NOT held.action <=> 'block' AS kept",
    )
    return unnest_rows(
        verdicts, "verdict", "kept", "target", "category", "valid_from", "valid_to"
    )
