"""Parse the scraper's logs into typed events, and summarize runs and errors."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    countDistinct,
    count_if,
    floor,
    format_string,
    greatest,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    try_divide,
    unix_micros,
    when,
)

from helpside.distributed.joins import lookup_join
from helpside.distributed.ordering import running_max
from helpside.functions.measures import total
from helpside.functions.parsing import typed
from helpside.functions.times import seconds_between, utc_date
from helpside.workspace import materialize_as_parquet

_LINE_PATTERN = r"(?s)\A(INFO|ERROR) : (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) : (.*)\z"
_LEVEL, _TIME, _MESSAGE = 1, 2, 3
_NUMBER_PATTERN = r"(\d{1,18})"
_SHAPE_PATTERN = rf"\({_NUMBER_PATTERN}, \d{{1,18}}\)"

# Captures division, season, date, hour, minute and second from a path relative to the log root.
_LOG_PATH_PATTERN = (
    r"\Ad(\d{1,18})/logs/([^/]+)_(\d{4}-\d\d-\d\d)_(\d\d)(\d\d)(\d\d)\.log\z"
)
# A run's lines are sorted in buckets of this size.
_LINES_PER_BUCKET = 4096


class _MessageFormat(NamedTuple):
    """A log message format; ``fields`` names the capture groups of its pattern."""

    kind: str
    pattern: str
    fields: tuple[str, ...] = ()
    errors_only: bool = False

    @property
    def whole(self) -> str:
        return rf"(?s)\A{self.pattern}\z"

    def field(self, message: Column, name: str) -> Column:
        """Extract a field's text; empty if ``message`` lacks it or does not match this format."""
        return regexp_extract(message, self.whole, self.fields.index(name) + 1)


# The message formats that the scraper writes. The first match determines a line's kind.
_SAVED_FORMAT = _MessageFormat(
    "saved",
    rf"SUCCESS : (.+) = {_SHAPE_PATTERN}(?: = {_NUMBER_PATTERN}\.csv)?",
    ("player", "n_rows", "slug"),
)
_MESSAGE_FORMATS = (
    _MessageFormat("roster", f"Bio = {_SHAPE_PATTERN}", ("n_rows",)),
    _SAVED_FORMAT,
    _MessageFormat(
        "skipped",
        rf"SUCCESS : (.+) - {_NUMBER_PATTERN}\.csv already exists",
        ("player", "slug"),
    ),
    _MessageFormat("retry", r"Trying again\.\.\."),
    _MessageFormat("gave_up", "Unable to parse (.+)", ("player",)),
    _MessageFormat("error", "(.+?) = (.+)", ("player", "detail"), errors_only=True),
)
_FIELD_TYPES = {
    "player": "string",
    "slug": "bigint",
    "n_rows": "bigint",
    "detail": "string",
}
_COUNTED_KINDS = {
    "n_saved": "saved",
    "n_skipped": "skipped",
    "n_errors": "error",
    "n_gave_up": "gave_up",
}


def _classify_message() -> Column:
    kind = when(col("message").isNull(), "unparsed")
    for message_format in _MESSAGE_FORMATS:
        is_match = col("message").rlike(message_format.whole)
        if message_format.errors_only:
            is_match &= col("level") == "ERROR"
        kind = kind.when(is_match, message_format.kind)
    return kind.otherwise("other")


def _extract_message_field(name: str) -> Column:
    candidates = [
        when(
            col("kind") == message_format.kind,
            message_format.field(col("message"), name),
        )
        for message_format in _MESSAGE_FORMATS
        if name in message_format.fields
    ]
    return coalesce(*candidates)


def _extract_line_group(group: int) -> Column:
    return regexp_extract("log_line", _LINE_PATTERN, group)


def _parse_log_timestamp() -> Column:
    utc_time = concat(translate(_extract_line_group(_TIME), ",", "."), lit("Z"))
    return utc_time.try_cast("timestamp").alias("logged_at")


def parse_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each ``log_line`` into event columns, preceded by ``passthrough_columns``."""
    has_timestamp = col("logged_at").isNotNull()
    events = (
        lines.withColumn("logged_at", _parse_log_timestamp())
        .withColumn("level", when(has_timestamp, _extract_line_group(_LEVEL)))
        .withColumn("message", when(has_timestamp, _extract_line_group(_MESSAGE)))
        .withColumn("kind", _classify_message())
        .withColumns({name: _extract_message_field(name) for name in _FIELD_TYPES})
    )
    fields = [
        typed(col(name), dtype).alias(name) for name, dtype in _FIELD_TYPES.items()
    ]
    return events.select(*passthrough_columns, "level", "logged_at", "kind", *fields)


def log_events(logs: DataFrame) -> DataFrame:
    """Return one event per log line, deduplicating lines that were shipped more than once."""
    return parse_lines(logs.distinct(), "run_id", "line_no")


def log_file_columns() -> dict[str, Column]:
    """Return columns parsed from a log's ``file_path``. ``started_at`` is null for other files."""
    parts = [
        regexp_extract("file_path", _LOG_PATH_PATTERN, group) for group in range(1, 7)
    ]
    division, season, date, *time = parts
    started_at = format_string("%s %s:%s:%sZ", date, *time).try_cast("timestamp")
    return {
        "division_id": division.try_cast("bigint"),
        "season": season,
        "started_at": started_at,
    }


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file to the materialized output of ``read_lines``."""
    block_key = ["file_path", "block"]
    block_sizes = lines.groupBy(block_key).agg(
        count("*").alias("n"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("file_path").orderBy("block"))
    with_offsets = lookup_join(
        lines,
        block_sizes.select(*block_key, (cumulative_count - col("last")).alias("shift")),
        block_key,
    )
    return with_offsets.withColumn(
        "line_no", (col("serial") + col("shift")).cast("int")
    )


def extract_saved_file_events(logs: DataFrame) -> DataFrame:
    """Return run ID, slug and timestamp of ``saved`` events naming a file. Supports streaming."""
    slug = (
        _SAVED_FORMAT.field(_extract_line_group(_MESSAGE), "slug")
        .try_cast("bigint")
        .alias("slug")
    )
    lines_with_file_name = logs.where(col("log_line").endswith(".csv"))
    return lines_with_file_name.select("run_id", slug, _parse_log_timestamp()).dropna()


def summarize_runs(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize each run's progress, failures, throughput and whether it finished its roster."""
    kind = col("kind")
    roster_line = when(kind == "roster", col("line_no"))
    run_metrics = events.groupBy("run_id").agg(
        min_by("n_rows", roster_line).alias("roster_rows"),
        *[
            count_if(kind == event_kind).alias(name)
            for name, event_kind in _COUNTED_KINDS.items()
        ],
        total(when(kind == "saved", col("n_rows"))).alias("rows_saved"),
        seconds_between(F.min("logged_at"), F.max("logged_at")).alias("elapsed_secs"),
    )
    count_columns = [*_COUNTED_KINDS, "rows_saved"]
    n_processed = col("n_saved") + col("n_skipped") + col("n_gave_up")
    return (
        runs.join(run_metrics, "run_id", "left")
        .fillna(0, count_columns)
        .select(
            "run_id",
            "season",
            "from_scratch",
            "roster_rows",
            *count_columns,
            coalesce(n_processed >= col("roster_rows"), lit(False)).alias("finished"),
            "elapsed_secs",
            try_divide("rows_saved", "elapsed_secs").alias("rows_per_sec"),
        )
    )


def summarize_error_causes(logs: DataFrame) -> DataFrame:
    """Aggregate errors by day and cause, with the time lost and the number recovered by a retry.

    A cause is the full, possibly multiline, error text with every number replaced by ``#``. The
    time lost to an error is the time since the run's previous timestamped line.
    """
    events = materialize_as_parquet(
        parse_lines(logs.distinct(), "run_id", "line_no", "log_line")
    )
    with_previous_timestamp = _with_previous_match(
        events, isnotnull("logged_at"), "logged_at"
    )
    errors = with_previous_timestamp.where(col("kind") == "error")
    full_errors = errors.join(
        _collect_continuation_lines(events), ["run_id", "line_no"], "left"
    )
    saves = events.where(col("kind") == "saved").groupBy("run_id", "player")
    last_saves = saves.agg(F.max("line_no").alias("last_save"))

    error_lines = array_prepend(coalesce("more", array()), col("detail"))
    error_text = array_join(
        array_remove(transform(error_lines, lambda line: trim(line)), ""), " "
    )
    elapsed_micros = unix_micros("logged_at") - unix_micros("max_before.logged_at")
    return (
        lookup_join(
            full_errors, last_saves, ["run_id", "player"], "left", key_source=events
        )
        .groupBy(
            utc_date("logged_at").alias("error_date"),
            regexp_replace(error_text, "[0-9]+", "#").alias("cause"),
        )
        .agg(
            count("*").alias("n_errors"),
            countDistinct("run_id").alias("n_runs"),
            count_if(col("last_save") > col("line_no")).alias("n_recovered"),
            (F.sum(greatest(elapsed_micros, lit(0))) / 1e6).alias("lost_secs"),
        )
    )


def _with_previous_match(
    events: DataFrame, condition: Column, column: str
) -> DataFrame:
    """Add ``max_before``: the ``line_no`` and ``column`` of the run's previous matching line."""
    bucket = floor(col("line_no") / _LINES_PER_BUCKET)
    value = when(condition, struct("line_no", column))
    return running_max(events, ["run_id"], ["line_no"], bucket, value)


def _collect_continuation_lines(events: DataFrame) -> DataFrame:
    """Collect each error's continuation lines as ``more``, up to the next message or line gap."""
    is_message_start = col("log_line").rlike(r"\A(?:INFO|ERROR)")
    continuations = _with_previous_match(events, is_message_start, "kind").where(
        ~is_message_start & (col("max_before.kind") == "error")
    )
    distance = (col("line_no") - col("max_before.line_no")).alias("distance")
    indexed_lines = continuations.select(
        "run_id", "max_before.line_no", struct(distance, "log_line").alias("piece")
    )
    sorted_lines = sort_array(collect_list("piece"))
    contiguous_lines = F.filter(
        sorted_lines, lambda line, index: line["distance"] == index + 1
    )
    return indexed_lines.groupBy("run_id", "line_no").agg(
        contiguous_lines["log_line"].alias("more")
    )
