"""Parallel reading of CSV files with multiline quoted fields.

A block may start inside a quoted field, which cannot be detected from that block alone. The file is
therefore read as physical lines, and each line is annotated with its effect on the quote state:

- ``opens`` is 1 if the line ends inside quotes when it starts outside them.
- ``resets`` is true if its end state is independent of its start state. Other lines toggle the state by ``opens``.

Blocks are summarized in the same way. A prefix scan over the small set of block summaries gives each
block's initial quote state, which is then used to merge its lines into records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from cartlake.functions.csv_text import ends_inside_quotes
from cartlake.functions.numbers import or_zero
from cartlake.sources.storage import materialize

_BLOCK_KEY_COLUMNS = ["part_start", "block"]


class ExportError(ValueError):
    """Raised when an export is invalid and cannot be published."""


def _quote_is_open(window: WindowSpec, initial_state: Column) -> Column:
    """Return whether each line or block starts inside quotes, using the parity of ``opens`` since the last reset."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    open_count = or_zero(F.sum("opens").over(preceding_window))
    open_count_before_reset = coalesce(
        F.max(when(col("resets"), open_count)).over(preceding_window), -initial_state
    )
    return (open_count - open_count_before_reset) % 2 == 1


def _materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Materialize ``df`` and return it, followed by the values of the ``metrics`` aggregates."""
    materialized = materialize(df, "csv")
    return materialized, *materialized.agg(*metrics).first()


def _summarize_blocks(lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the row numbers of each block's ``first_row``, first ``header`` match and last ``reset``."""
    row = col("row")
    return lines.groupBy(*_BLOCK_KEY_COLUMNS, *extra_keys).agg(
        F.min(row).alias("first_row"),
        F.min(when(col("like_header"), row)).alias("header"),
        F.max(when(col("resets"), row)).alias("reset"),
    )


def _compute_block_states(lines: DataFrame) -> DataFrame:
    """Return ``first_row`` and ``header`` from :func:`_summarize_blocks`, plus each block's ``starts_open`` state.

    Only lines that open a quote are shuffled individually.
    """
    blocks = (
        _summarize_blocks(lines, when(col("opens") == 1, col("row")).alias("opener"))
        .withColumn(
            "reset", F.max("reset").over(Window.partitionBy(*_BLOCK_KEY_COLUMNS))
        )
        .groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(
            *(F.min(name).alias(name) for name in ("first_row", "header")),
            count_if(col("opener") >= or_zero("reset")).alias("opens"),
            (count("reset") > 0).alias("resets"),
        )
    )
    starts_open = _quote_is_open(
        Window.partitionBy("part_start").orderBy("block"), lit(0)
    )
    return blocks.select(
        *_BLOCK_KEY_COLUMNS,
        "first_row",
        "header",
        starts_open.cast("int").alias("starts_open"),
    )


def _concat_in_order(sort_column: str) -> Column:
    """Return an aggregate expression that concatenates ``value`` with newlines, ordered by ``sort_column``."""
    return array_join(
        sort_array(collect_list(struct(sort_column, "value")))["value"], "\n"
    ).alias("value")


def _merge_lines_within_blocks(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record and block. Continuations from an earlier block have a null ``position``."""
    block_window = Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("row")
    annotated = lines.withColumn(
        "continues", _quote_is_open(block_window, col("starts_open"))
    )
    annotated = annotated.withColumn(
        "position", F.max(when(~col("continues"), col("position"))).over(block_window)
    )
    is_single_line = ~col("continues") & (col("opens") == 0)
    multiline = (
        annotated.filter(~is_single_line)
        .groupBy(*_BLOCK_KEY_COLUMNS, "position")
        .agg(_concat_in_order("row"))
    )
    return annotated.filter(is_single_line).select(multiline.columns).union(multiline)


def _merge_records_across_blocks(records: DataFrame) -> tuple[DataFrame, int]:
    """Merge records that span blocks. Return all records and the size in bytes of the largest merged one."""
    preceding_window = (
        Window.partitionBy("part_start")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_starts = records.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        F.max(F.max("position")).over(preceding_window).alias("position")
    )
    continuations = (
        records.filter(isnull("position"))
        .drop("position")
        .join(record_starts, _BLOCK_KEY_COLUMNS)
    )
    continuations = materialize(continuations, "csv")
    record_key = ["part_start", "position"]
    fragments = (
        records.join(continuations, record_key, "left_semi")
        .unionByName(continuations)
        .groupBy(record_key)
    )
    max_size = (
        fragments.agg(F.sum(octet_length("value")).alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )
    single_block_records = records.dropna(subset="position").join(
        continuations, record_key, "left_anti"
    )
    return (
        single_block_records.drop("block").unionByName(
            fragments.agg(_concat_in_order("block"))
        ),
        max_size,
    )


def assemble_records(physical_lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return ``line_id`` and ``line_text`` for every record and empty line after each part file's header.

    Steps that the file does not need are skipped, which does not affect the result.

    Args:
        physical_lines: One row per line, with its text (``value``), a ``like_header`` flag, the byte offsets of its
            part file (``part_start``) and its ``block``, and a ``row`` number that increases within the block.
        max_record_bytes: Size limit for multiline records. A larger one raises before it is merged across blocks.
    """
    text = col("value")
    ends_open_if_closed = ends_inside_quotes(text)
    ends_open_if_open = ~text.contains('"') | ends_inside_quotes(concat(lit('"'), text))
    lines = physical_lines.withColumns(
        {
            "opens": ends_open_if_closed.cast("int"),
            "resets": ends_open_if_closed == ends_open_if_open,
        }
    )
    lines, has_quoted_newlines = _materialize_with_metrics(lines, F.max("opens"))

    has_header_mismatch = (col("block") == 0) & ~col("header").eqNullSafe(
        col("first_row")
    )
    blocks = (
        _compute_block_states(lines)
        if has_quoted_newlines
        else _summarize_blocks(lines)
    )
    blocks, mismatch_count = _materialize_with_metrics(
        blocks, count_if(has_header_mismatch)
    )
    if mismatch_count:
        raise ExportError(
            f"{mismatch_count} of the parts have another header than the first."
        )

    records = lines.join(blocks, _BLOCK_KEY_COLUMNS).withColumn(
        "position", col("block") + col("row") - col("first_row")
    )
    if has_quoted_newlines:
        max_size_agg = F.max(when(text.contains("\n"), octet_length(text)).otherwise(0))
        records, max_in_block_size, continuation_count = _materialize_with_metrics(
            _merge_lines_within_blocks(records),
            max_size_agg,
            count_if(isnull("position")),
        )
        records, max_cross_block_size = (
            _merge_records_across_blocks(records)
            if continuation_count
            else (records, 0)
        )
        if max(max_in_block_size, max_cross_block_size) > max_record_bytes:
            raise ExportError(
                f"A quoted field runs on for more than {max_record_bytes} bytes. Is a quote left open?"
            )
    stripped_text = when(
        text.endswith("\r"), regexp_replace(text, r"\r\z", "")
    ).otherwise(text)
    line_id = col("part_start") + col("position")
    return records.filter(col("position") > 0).select(
        line_id.alias("line_id"), stripped_text.alias("line_text")
    )
