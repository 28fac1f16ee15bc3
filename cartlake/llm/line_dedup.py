"""Removing boilerplate: lines that appear on many different sites.

How often a line occurs says little, since one site may repeat it endlessly. How many sites carry it is
estimated with one HyperLogLog sketch per line hash. Sketches merge before the shuffle and have a bounded
size, so the most common line costs little more than any other. Only lines whose estimate is too near the
threshold to be trusted have their sites counted exactly.

Boilerplate is a tiny part of all lines. If a count shows that its hashes are few enough, they go to every task, and
no text is shuffled. Otherwise each document is joined with the positions of the lines that it loses.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    col,
    collect_set,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.batches import lengths_to_offsets
from cartlake.llm.tables import (
    WORD_PATTERN,
    Workspace,
    bind,
    document_key,
    materialize_result,
    temp_column_name,
    join_attributes,
)
from cartlake.operators.joins import join_skewed

_PADDING = b" \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def _line_hash(line: Column) -> Column:
    """The hash of a line without the white space around it; null for a blank one."""
    bare = btrim(line.cast("binary"), lit(_PADDING))
    return when(length(bare) > 0, xxhash64(bare))


def _explode_line_hashes(documents: DataFrame, owner: Column) -> DataFrame:
    """The ``owner``, ``position`` and ``line`` hash of every line that is not blank."""
    lines = documents.select(owner, "text").select(
        "*", posexplode(split("text", "\n")).alias("position", "line")
    )
    return (
        lines.withColumn("line", _line_hash(col("line")))
        .drop("text")
        .dropna(subset="line")
    )


def _find_boilerplate_hashes(
    occurrences: DataFrame, min_sites: int, precision: int, work: Workspace
) -> DataFrame:
    """The hashes of the lines that are on at least ``min_sites`` sites."""
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (precision / 2)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision))
    estimates = occurrences.groupBy("line").agg(estimate.alias("sites"))
    suspects = work.hold(estimates.filter(col("sites") >= min_sites - margin))
    certain = col("sites") > min_sites + margin

    doubtful = join_skewed(occurrences, suspects.filter(~certain), "line", "left_semi")
    confirmed = (
        doubtful.distinct().groupBy("line").count().filter(col("count") >= min_sites)
    )
    return work.hold(
        suspects.filter(certain).select("line").union(confirmed.select("line"))
    )


def _positions_by_broadcast(
    documents: DataFrame, boilerplate: DataFrame
) -> tuple[DataFrame, str]:
    """The documents with one more column, a struct of the ``positions`` of their boilerplate, and its name."""
    hashes = documents.sparkSession.sparkContext.broadcast(
        np.sort(boilerplate.toArrow()["line"].to_numpy())
    )

    @arrow_udf("positions array<int>")
    def find(lines: pa.Array) -> pa.Array:
        bounds = lengths_to_offsets(pc.list_value_length(lines).fill_null(0).to_numpy())
        flat = lines.flatten()
        first, stop = (
            np.searchsorted(hashes.value, flat.fill_null(0), side)
            for side in ("left", "right")
        )
        hits = np.flatnonzero((stop > first) & np.asarray(flat.is_valid()))
        per_text = np.searchsorted(hits, bounds)
        positions = (hits - np.repeat(bounds[:-1], np.diff(per_text))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(per_text, positions)], ["positions"]
        )

    # Marked like this, it is not computed a second time for a filter on the result.
    name = temp_column_name(documents, "removal")
    find_once = find.asNondeterministic()
    return (
        documents.withColumn(
            name, find_once(transform(split("text", "\n"), _line_hash))
        ),
        name,
    )


def _positions_by_join(
    documents: DataFrame, boilerplate: DataFrame
) -> tuple[DataFrame, str]:
    """The same for any amount of boilerplate."""
    unwanted = join_skewed(
        _explode_line_hashes(documents, document_key().alias("key")),
        boilerplate,
        "line",
        "left_semi",
    )
    removals = materialize_result(
        unwanted.groupBy("key").agg(collect_set("position").alias("positions")),
        "boilerplate",
    )
    return join_attributes(documents, document_key(), removals)


def _remove_lines(text: Column, positions: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(kept, lambda position: lines[position]), "\n")

    return bind(split(text, "\n"), remaining)


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    precision: int = 12,
    max_broadcast: int = 1 << 23,
    article_bytes: int | None = None,
) -> DataFrame:
    """Remove from every text the lines that occur on at least ``min_sites`` different sites.

    Lines end at line feeds and are compared without the white space around them. Blank lines stay, and so
    does every byte of the other lines. A null text stays null, and a text of nothing but boilerplate becomes
    empty. All documents without a site count as one site. Repeated rows and rows without an id are cleaned
    like any other, at any length, and an empty table stays empty.

    Args:
        documents: Rows with ``doc_id``, ``text`` and the site column.
        site: The column that names where a document comes from.
        min_sites: On how many sites a line becomes boilerplate.
        precision: The sketches have ``2 ** precision`` registers. With fewer, more lines are counted exactly.
        max_broadcast: The most hashes, of 8 bytes each, that are sent to every task. It does not change the result.
        article_bytes: If given, a text of at least this size that would lose all its lines stays as it is. It is an
            article that many sites carry whole, and near-dedup can then keep one copy of it.

    Returns:
        Every row with all its columns, the new ``text``, and ``n_lines_removed``, which replaces a column of
        that name.
    """
    with Workspace(documents.sparkSession, "lines") as work:
        occurrences = work.hold(
            _explode_line_hashes(documents, xxhash64(site).alias("site")).drop(
                "position"
            )
        )
        boilerplate = _find_boilerplate_hashes(occurrences, min_sites, precision, work)
        locate = (
            _positions_by_broadcast
            if boilerplate.count() <= max_broadcast
            else _positions_by_join
        )
        joined, removal = locate(documents, boilerplate)

    positions = col(removal)["positions"]
    rest = temp_column_name(joined, "rest")
    shortened = when(array_size(positions) > 0, _remove_lines(col("text"), positions))
    changes = isnotnull(rest)
    if article_bytes is not None:
        changes &= (octet_length("text") < article_bytes) | col(rest).rlike(
            WORD_PATTERN
        )
    cleaned = {
        "text": when(changes, col(rest)).otherwise(col("text")),
        "n_lines_removed": when(changes, array_size(positions))
        .otherwise(0)
        .cast("long"),
    }
    # Filters are not pushed below a generator. Below a projection, each would shorten the text again.
    return (
        joined.withColumn(rest, explode(array(shortened)))
        .withColumns(cleaned)
        .drop(removal, rest)
    )
