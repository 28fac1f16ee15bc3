"""Exact substring deduplication: remove long passages that repeat within a corpus, using suffix arrays.

A window is the ``min_bytes`` bytes starting at a given position. Identical windows are adjacent in suffix order,
but one row per suffix would be many times the size of the corpus, so suffixes are shuffled in segments. A window's
anchor (minimizer) is its fixed-width substring with the smallest hash. Identical windows have identical anchors,
and consecutive windows usually share one; a segment is the bytes of a run of windows with the same anchor. Segments
are partitioned by anchor, and each task sorts their suffixes bucket by bucket (see ``suffix_sort``) and compares
adjacent entries.

Three optimizations keep tasks small without missing any duplicates. Segments whose anchor occurs only once are
filtered out. Identical segments are deduplicated and shuffled once, with a copy count. Skewed anchors with too many
distinct segments, such as those in a line most documents share, have their segments split again with wider anchors,
which include more of the distinguishing context.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cartlake.llm.batches import (
    Texts,
    concat_ranges,
    run_start_mask,
    sliding_byte_view,
    rolling_hashes,
    rebatch_by_key,
)
from cartlake.llm.suffix_sort import SuffixOrder
from cartlake.llm.tables import (
    Workspace,
    bind,
    document_key,
    materialize_result,
    join_attributes,
)
from cartlake.operators.joins import join_skewed

_WINDOWS_PER_SCAN = 1 << 15
_WINDOWS_PER_SEGMENT = 1 << 11


def _find_anchor_changes(
    data: np.ndarray, window: int, width: int, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchor hashes of windows where the anchor position changes or a split is forced."""
    offsets = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_SCAN):
        hashes = rolling_hashes(
            data[start : start + _WINDOWS_PER_SCAN + window - 1], width
        )
        # Pack the position into the low bits so that hash ties resolve to the leftmost position.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, window - width + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions = minima.astype(np.uint32)
        changed = run_start_mask(positions)
        changed[0], prev_position = start + int(
            positions[0]
        ) != prev_position, start + int(positions[-1])
        changed[
            splits[slice(*np.searchsorted(splits, [start, start + len(positions)]))]
            - start
        ] = True
        offsets.append(np.flatnonzero(changed) + start)
        anchors.append(hashes[positions[changed]])
    return np.concatenate(offsets), np.concatenate(anchors).view(np.int64)


def _segment_batch(batch: pa.RecordBatch, window: int, width: int) -> pa.RecordBatch:
    texts = Texts.of(batch["data"])
    offsets, anchors = _find_anchor_changes(texts.data, window, width, texts.bounds)
    row_ids = texts.text_at(offsets)
    stops = np.minimum(
        np.append(offsets, len(texts.data))[1:], texts.bounds[row_ids + 1] - window + 1
    )
    offsets, stops, anchors, row_ids = (
        values[stops > offsets] for values in (offsets, stops, anchors, row_ids)
    )

    # In periodic text the anchor shifts but keeps its hash. Merge these runs, then split them to a bounded length.
    runs = np.flatnonzero(run_start_mask(anchors) | run_start_mask(row_ids))
    shift_counts = np.diff(runs, append=len(offsets)) - 1
    segment_counts = -(
        (offsets[runs] - stops[runs + shift_counts]) // _WINDOWS_PER_SEGMENT
    )
    runs = np.repeat(runs, segment_counts)
    shift_counts = np.repeat(shift_counts, segment_counts)
    starts = offsets[runs] + concat_ranges(segment_counts) * _WINDOWS_PER_SEGMENT
    ends = (
        np.minimum(starts + _WINDOWS_PER_SEGMENT, stops[runs + shift_counts])
        + window
        - 1
    )

    data = memoryview(texts.data)
    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    columns = {
        "key": batch["key"].take(row_ids[runs]),
        "copies": batch["copies"].take(row_ids[runs]),
        "start": (starts - texts.bounds[row_ids[runs]]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "anchor": anchors[runs],
        "recurs": shift_counts > 0,
        "digest": pa.array(digests, pa.binary()),
    }
    return pa.record_batch(columns)


def _find_shared_segments(
    texts: DataFrame, window: int, width: int, workspace: Workspace
) -> DataFrame:
    """Return metadata (no bytes) for segments whose anchor occurs more than once, even within a single segment."""
    schema = (
        texts.select("key", "copies")
        .schema.toNullable()
        .add("start", "integer")
        .add("length", "integer")
    )
    schema = (
        schema.add("anchor", "long").add("recurs", "boolean").add("digest", "binary")
    )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_segment_batch(batch, window, width) for batch in batches)

    with Workspace(texts.sparkSession, "segments") as temp_workspace:
        segments = temp_workspace.hold(texts.mapInArrow(segment_partition, schema))
        counts = segments.groupBy("anchor").agg(
            F.sum(col("copies") + col("recurs").cast("long")).alias("uses")
        )
        return workspace.hold(
            join_skewed(segments, counts.filter(col("uses") > 1), "anchor", "left_semi")
        )


def _build_segment_requests(
    segments: DataFrame, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Collect one location per distinct segment into ``requests`` by key, flagging skewed anchors as ``crowded``."""
    location = F.min(struct("key", "start")).alias("place")
    deduped = workspace.hold(
        segments.groupBy("anchor", "digest", "length").agg(
            F.sum("copies").alias("copies"), location
        )
    )
    skew_flags = deduped.groupBy("anchor").agg(
        (F.sum("length") > block_bytes).alias("crowded")
    )
    deduped = join_skewed(
        deduped, skew_flags.filter("crowded"), "anchor", "left"
    ).fillna(False, "crowded")
    request = struct("digest", "anchor", "copies", "crowded", "place.start", "length")
    return workspace.hold(
        deduped.groupBy("place.key").agg(collect_list(request).alias("requests"))
    )


def _fetch_segment_bytes(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``digest``, ``anchor``, ``copies``, ``crowded`` and ``data`` for each requested segment."""

    def attach_bytes(data: Column) -> Column:
        return transform(
            "requests",
            lambda req: req.withField(
                "data", substring(data, req.start + 1, req.length)
            ),
        )

    sources = texts.select("key", "data").dropDuplicates(["key"]).join(requests, "key")
    return sources.select(inline(bind(col("data"), attach_bytes))).drop(
        "start", "length"
    )


def _mark_repeated_windows(block: Texts, copies: np.ndarray, window: int) -> np.ndarray:
    """Mark the first byte of each window that matches a neighbour in suffix order or has multiple copies."""
    window_counts = np.diff(block.bounds) - window + 1
    suffixes = np.repeat(block.bounds[:-1], window_counts) + concat_ranges(
        window_counts
    )
    is_repeated = np.zeros(len(block.data), bool)
    is_repeated[suffixes] = np.repeat(copies > 1, window_counts)
    windows = sliding_byte_view(block.data, f"S{window}")
    tails = sliding_byte_view(block.data[window - 8 :], "u8")
    prev_suffix = suffixes[:0]
    for bucket in SuffixOrder(block.data).sorted_buckets(suffixes):
        ordered = np.concatenate([prev_suffix, bucket])
        candidates = np.flatnonzero(~run_start_mask(tails[ordered]))
        matches = candidates[
            windows[ordered[candidates]] == windows[ordered[candidates - 1]]
        ]
        is_repeated[ordered[matches]] = is_repeated[ordered[matches - 1]] = True
        prev_suffix = ordered[-1:]
    return is_repeated


def _search_segments(segments: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Find repeated spans within segments, using the segment digest as ``key``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            group_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
            block_starts = group_starts[
                run_start_mask(
                    Texts.of(batch["data"]).bounds[group_starts] // block_bytes
                )
            ]
            for start, stop in pairwise([*block_starts, len(batch)]):
                block_rows = batch.slice(start, stop - start)
                block = Texts.of(block_rows["data"])
                starts, stops = block.runs(
                    _mark_repeated_windows(
                        block, block_rows["copies"].to_numpy(), window
                    )
                )
                row_ids = block.text_at(starts)
                spans = {
                    "first": starts - block.bounds[row_ids],
                    "stop": stops + window - 1 - block.bounds[row_ids],
                }
                yield pa.record_batch(
                    {"key": block_rows["digest"].take(row_ids), **spans}
                )

    partitioned = (
        segments.drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(search_partition, "key binary, first long, stop long")


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    widths: Sequence[int],
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``[first, stop)`` spans covering all repeated windows in rows of ``key``, ``copies`` and ``data``."""
    width, *remaining_widths = widths
    segments = _find_shared_segments(texts, window, width, workspace)
    deduped = workspace.hold(
        _fetch_segment_bytes(
            _build_segment_requests(segments, block_bytes, workspace), texts
        )
    )
    skewed = deduped.filter("crowded").select(
        col("digest").alias("key"), "copies", "data"
    )
    if remaining_widths and not skewed.isEmpty():
        spans = _search_segments(deduped.filter(~col("crowded")), window, block_bytes)
        spans = spans.union(
            _find_repeated_spans(
                skewed, window, remaining_widths, block_bytes, workspace
            )
        )
    else:
        spans = _search_segments(deduped, window, block_bytes)
    segment_spans = segments.join(
        workspace.hold(spans).withColumnRenamed("key", "digest"), "digest"
    )
    return segment_spans.select(
        "key", *((col("start") + col(name)).alias(name) for name in ("first", "stop"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into ``firsts`` and ``stops`` arrays.

    Starts and stops are sorted independently. A merged span ends wherever the next start exceeds the current stop.
    """
    grouped = spans.groupBy("key").agg(
        collect_set(struct("first", "stop")).alias("spans")
    )
    bounds = struct(
        sort_array("spans.first").alias("firsts"),
        sort_array("spans.stop").alias("stops"),
    )

    def has_gap(stop: Column, start: Column) -> Column:
        return coalesce(stop < start, lit(True))

    def merge_intervals(bounds: Column) -> Column:
        starts = F.filter(
            bounds.firsts,
            lambda start, index: has_gap(get(bounds.stops, index - 1), start),
        )
        stops = F.filter(
            bounds.stops,
            lambda stop, index: has_gap(stop, get(bounds.firsts, index + 1)),
        )
        return struct(starts.alias("firsts"), stops.alias("stops"))

    return grouped.select("key", bind(bounds, merge_intervals).alias("runs")).select(
        "key", "runs.*"
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, block_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are read as UTF-8. A substring never crosses document boundaries, but its duplicate may be in the same
    document and may overlap it. Duplicates are detected on the original input, and every occurrence is removed,
    including the first. Null, empty and short texts are unchanged. Each row counts as an occurrence, so duplicate
    rows match each other; ids may be null or duplicated. The suffixes of a long text are distributed across many
    tasks. Empty input produces empty output.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length of a duplicate substring to remove. Must be at least 8.
        block_bytes: Approximate number of bytes a task sorts at once. Does not affect the result.

    Returns:
        All input rows and columns, plus ``removed_spans`` (merged ``[start, end)`` byte ranges) and ``kept_bytes``,
        which overwrite existing columns of the same names. ``text`` also contains only the kept bytes, with a
        replacement character wherever a multi-byte character was split.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    widths = sorted(
        {
            max(width, 8)
            for width in (min_bytes // 6, min_bytes * 4 // 5, min_bytes - 8, min_bytes)
        }
    )
    data = coalesce(col("text"), lit("")).cast("binary")
    candidates = documents.filter(octet_length("text") >= min_bytes)
    texts = candidates.select(
        document_key().alias("key"),
        lit(1).cast("long").alias("copies"),
        data.alias("data"),
    )
    with Workspace(documents.sparkSession, "repeats") as workspace:
        removals = materialize_result(
            _merge_spans(
                _find_repeated_spans(texts, min_bytes, widths, block_bytes, workspace)
            ),
            "spans",
        )

    joined, spans_col = join_attributes(documents, document_key(), removals)
    span_starts, span_stops = (
        coalesce(col(spans_col)[name], array()) for name in ("firsts", "stops")
    )

    def remove_spans(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        starts = array_prepend(span_stops, 0)
        ends = array_append(span_starts, length(data))
        return array_join(zip_with(starts, ends, slice_bytes), "").cast("binary")

    spans = zip_with(
        span_starts,
        span_stops,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    result = joined.withColumns(
        {"removed_spans": spans, "kept_bytes": bind(data, remove_spans)}
    ).drop(spans_col)
    return result.withColumn(
        "text",
        when(isnotnull("text"), make_valid_utf8(col("kept_bytes").cast("string"))),
    )
