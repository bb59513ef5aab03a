"""Deduplicate runs of consecutive lines by winnowing over line hashes.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). The minimum hash in each window of ``min_lines`` lines is a fingerprint, so all copies of
a run of that length share a fingerprint at the same offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from helpside.llm.documents import KEY, attach_results, select_keyed_texts
from helpside.llm.expressions import index_range, let
from helpside.llm.scratch import join_summary, store

_PADDING = " \t\v\f\r"


def find_repeated_runs(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Return the key and zero-based ``first_line`` and ``last_line`` of each run of repeated lines.

    A line is repeated if it is part of a run of ``min_lines`` lines that also starts at an earlier
    position: in a document with a smaller id, or earlier in the same document. Lines are trimmed
    before comparison, and blank lines neither count towards a run nor end it.

    Each fingerprint is joined only to its first occurrence, so frequent lines cause no all-pairs
    join. Windows that fail that match are then compared with each other, so no run is missed.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    fingerprints = let(
        _hash_lines(col("text")), lambda lines: _winnow(lines, min_lines)
    )
    occurrences = store(select_keyed_texts(docs).select(*KEY, inline(fingerprints)))
    matches = store(_extend_matches(occurrences, min_lines))

    def line_at(offset: Column) -> Column:
        return get("around", offset + min_lines - 1)["line"]

    runs = matches.where(col("before") + col("after") + 1 >= min_lines).select(
        *KEY,
        line_at(-col("before")).alias("first_line"),
        line_at(col("after")).alias("last_line")
    )
    return _merge_runs(runs.unionByName(_match_other_windows(matches, min_lines)))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Remove repeated runs of lines from ``docs`` and add ``removed_runs`` and ``removed_lines``.

    No rows are dropped, whatever their text length before or after removal. Rows with a null text
    or id keep their text. Rows with the same id and text count as one document and get the same
    result; different texts that share an id are ordered deterministically. Empty input gives empty
    output. Existing ``removed_runs`` and ``removed_lines`` columns are overwritten.
    """
    runs = sort_array(collect_list(struct("first_line", "last_line")))
    runs_by_doc = (
        find_repeated_runs(docs, min_lines)
        .groupBy(KEY)
        .agg(
            runs.alias("runs"),
            F.sum(col("last_line") - col("first_line") + 1).alias("n_lines"),
        )
    )
    deduped_text = let(
        split("row.text", "\n"), lambda lines: _drop_lines_in_runs(lines, col("runs"))
    )
    row = (
        col("row")
        .withField(
            "text", when(isnull("runs"), col("row.text")).otherwise(deduped_text)
        )
        .withField("removed_runs", coalesce("runs", array()))
        .withField("removed_lines", coalesce("n_lines", lit(0)))
    )
    return attach_results(docs, runs_by_doc).select(row.alias("row")).select("row.*")


def _hash_lines(text: Column) -> Column:
    def hash_line(content: Column, line_number: Column) -> Column:
        line = struct(xxhash64(content).alias("hash"), line_number.alias("line"))
        return when(content != "", line)

    trimmed_lines = transform(split(text, "\n"), lambda line: _strip(line))
    return array_compact(transform(trimmed_lines, hash_line))


def _strip(line: Column) -> Column:
    # Trimming a set of characters decodes the whole line, so only padded lines are trimmed.
    is_padded = lit(False)
    for char in _PADDING:
        is_padded |= line.startswith(char) | line.endswith(char)
    return when(is_padded, btrim(line, lit(_PADDING))).otherwise(line)


def _winnow(lines: Column, window_size: int) -> Column:
    """Select each window's minimum-hash line. ``around`` holds all lines sharing a window with it."""

    def find_min_index(start: Column) -> Column:
        hashes = array(
            *[get(lines, start + offset)["hash"] for offset in range(window_size)]
        )
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def build_fingerprint(index: Column) -> Column:
        context = array(
            *[
                get(lines, index + offset)
                for offset in range(1 - window_size, window_size)
            ]
        )
        line = get(lines, index)
        fields = [line[name].alias(name) for name in ("hash", "line")]
        return struct(*fields, context.alias("around"))

    starts = index_range(lit(0), size(lines) - window_size + 1)
    return transform(
        array_distinct(transform(starts, find_min_index)), build_fingerprint
    )


def _extend_matches(occurrences: DataFrame, window_size: int) -> DataFrame:
    """Count the lines ``before`` and ``after`` each later occurrence that match the first one.

    A match extends only to the end of the surrounding windows; the next fingerprint covers the rest.
    """
    occurrence = struct(struct(*KEY, "line").alias("place"), "around")
    first_seen = occurrences.groupBy("hash").agg(
        F.min(occurrence).alias("first"), F.count("*").alias("n")
    )
    joined = join_summary(occurrences, first_seen.where(col("n") > 1).drop("n"), "hash")

    def count_matching_lines(direction: int) -> Column:
        count = lit(window_size - 1)
        for distance in reversed(range(1, window_size)):
            index = window_size - 1 + direction * distance
            is_match = (
                col("around")[index]["hash"] == col("first.around")[index]["hash"]
            )
            count = when(is_match, count).otherwise(distance - 1)
        return count

    duplicates = joined.where(occurrence["place"] > col("first.place"))
    extents = count_matching_lines(-1).alias("before"), count_matching_lines(1).alias(
        "after"
    )
    return duplicates.select(*KEY, "hash", "around", *extents)


def _match_other_windows(matches: DataFrame, window_size: int) -> DataFrame:
    """Find duplicates among windows that do not match their fingerprint's first occurrence."""

    def get_unmatched_window(n_before: int) -> Column:
        lines = F.slice("around", window_size - n_before, window_size)
        is_matched = (col("before") >= n_before) & (
            col("after") >= window_size - 1 - n_before
        )
        is_complete = lines[0].isNotNull() & lines[window_size - 1].isNotNull()
        return when(
            ~is_matched & is_complete & (array_min(lines["hash"]) == col("hash")), lines
        )

    exploded = matches.select(
        *KEY,
        explode(array(*map(get_unmatched_window, range(window_size)))).alias("lines")
    )
    line_numbers = col("lines.line")
    bounds = line_numbers[0].alias("first_line"), line_numbers[window_size - 1].alias(
        "last_line"
    )
    windows = exploded.where(col("lines").isNotNull()).select(
        xxhash64("lines.hash").alias("content"), struct(*KEY, *bounds).alias("place")
    )
    first_seen = windows.groupBy("content").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    joined = join_summary(windows, first_seen.where(col("n") > 1), "content")
    return joined.where(col("place") > col("first")).select("place.*")


def _merge_runs(runs: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(KEY).orderBy("first_line", "last_line")
    prev_max_line = F.max("last_line").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn("is_new", col("first_line") > prev_max_line + 1)
    numbered = flagged.withColumn("stretch", count_if("is_new").over(window_spec))
    bounds = [
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    ]
    return numbered.groupBy(*KEY, "stretch").agg(*bounds).drop("stretch")


def _drop_lines_in_runs(lines: Column, runs: Column) -> Column:
    starts = array_prepend(transform(runs, lambda run: run["last_line"] + 1), 0)
    stops = array_append(runs["first_line"], size(lines))
    retained_indices = flatten(zip_with(starts, stops, index_range))
    return array_join(
        transform(retained_indices, lambda index: get(lines, index)), "\n"
    )
