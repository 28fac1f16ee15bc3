"""Grade document toxicity using ordinal regression on bag-of-words features.

A text's features are its lowercased words and their stems (prefixes of several lengths). Spark counts them over the
labelled sample and selects the markers: features that are significantly more frequent in toxic documents. Only
markers get a weight (see ``ordinal``), and weights are non-negative, so no amount of harmless text can mask a toxic
passage or add up to a toxic score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from cartlake.llm.batches import (
    Texts,
    to_binary_column,
    lengths_to_offsets,
    in_range,
    run_start_mask,
    sliding_byte_view,
    release_memory,
    span_hashes,
)
from cartlake.llm.model_files import load_arrays, save_arrays
from cartlake.llm.ordinal import Examples, OrdinalModel, fit_ordinal
from cartlake.llm.tables import Workspace, temp_column_name

_STEM_BYTES = (4, 6)
# A marker must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_LIFT = 8
_WIDE_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


def _iter_feature_batches(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and feature id of every feature occurrence, one chunk of texts at a time."""
    row_offset = 0
    for chunk in Texts.of(text).portions():
        lowercased = pc.utf8_lower(to_binary_column(*chunk).view(pa.string()))
        texts = Texts.of(pc.replace_substring_regex(lowercased, _WIDE_SEPARATOR, " "))
        data = texts.data
        starts, ends = texts.runs(
            (data > 127) | in_range(data, "a", "z") | in_range(data, "0", "9")
        )
        word_counts = np.diff(np.searchsorted(starts, texts.bounds))
        rows = np.repeat(np.arange(len(word_counts)) + row_offset, word_counts)
        feature_rows = [rows]
        features = [span_hashes(data, starts, ends)]
        prefixes = sliding_byte_view(data, "<u8")[starts]
        lengths = ends - starts
        for stem_length in _STEM_BYTES:
            long_words = np.flatnonzero(lengths > stem_length)
            rows = rows[long_words]
            prefixes = prefixes[long_words]
            lengths = lengths[long_words]
            feature_rows.append(rows)
            features.append(prefixes << 64 - 8 * stem_length)
        yield np.concatenate(feature_rows), np.concatenate(features).view(np.int64)
        row_offset += len(word_counts)
    release_memory()


def _find_markers(text: pa.Array, markers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row index, marker index) pairs for the markers in each text, as two arrays.

    A single occurrence may be noise, so a repeated marker is listed twice. Further occurrences are ignored.
    """
    pairs = [np.empty(0, np.int64)]
    for rows, features in _iter_feature_batches(text):
        indices = pc.index_in(features, pa.array(markers)).fill_null(-1).to_numpy()
        unique_pairs, counts = np.unique(
            (rows * len(markers) + indices)[indices >= 0], return_counts=True
        )
        pairs.append(np.repeat(unique_pairs, np.minimum(counts, 2)))
    return np.divmod(np.concatenate(pairs), max(len(markers), 1))


@dataclass(frozen=True)
class SeverityModel:
    """Marker features, the ordinal regression fitted on them, and the mapping from its ranks to grades."""

    markers: np.ndarray
    regression: OrdinalModel
    grades: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora can be graded consistently."""
        save_arrays(
            spark,
            path,
            markers=self.markers,
            grades=self.grades,
            **self.regression._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        arrays = load_arrays(spark, path)
        return cls(
            arrays["markers"],
            OrdinalModel(*map(arrays.get, OrdinalModel._fields)),
            arrays["grades"],
        )

    def grade_chances(self, text: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        tail_probs = self.regression.chances_above(
            self.regression.scores(*_find_markers(text, self.markers), len(text))
        )
        return np.abs(np.diff(tail_probs, axis=1, prepend=1.0, append=0.0))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, grade: str, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents and return ``text`` and ``grade``, deduplicated by text."""
    graded = labels.select("doc_id", col(grade).cast("long").alias("grade")).dropna()
    graded = graded.groupBy("doc_id").agg(
        greatest(F.max("grade"), lit(0)).alias("grade")
    )
    sample = graded.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", make_valid_utf8("text").alias("text")).filter(
        isnotnull("text")
    )
    labelled = (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
    )
    return labelled.groupBy("text").agg(F.max("grade").alias("grade"))


def _select_markers(examples: DataFrame, max_markers: int) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic examples, using a likelihood-ratio test."""
    n_toxic, n_clean = examples.agg(
        count_if(col("grade") > 0), count_if(col("grade") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["grade"].to_numpy() > 0
            for rows, features in _iter_feature_batches(batch["text"]):
                encoded = pa.array(features).dictionary_encode()
                pairs = np.sort(rows << 32 | encoded.indices.to_numpy())
                rows, codes = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
                toxic_counts = np.bincount(
                    codes[is_toxic[rows]], minlength=len(encoded.dictionary)
                )
                clean_counts = np.bincount(codes) - toxic_counts
                yield pa.record_batch(
                    {
                        "feature": encoded.dictionary,
                        "toxic": toxic_counts,
                        "clean": clean_counts,
                    }
                )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "feature long, toxic long, clean long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood_ratio(count: Column, total: int) -> Column:
        expected = (col("toxic") + col("clean")) * (total / (n_toxic + n_clean))
        cells = (count, expected), (total - count, total - expected)
        return sum(
            when(obs > 0, obs * log(obs / exp)).otherwise(0.0) for obs, exp in cells
        )

    # The vocabulary grows with the sample size, so the significance threshold must grow too to limit false positives.
    llr = log_likelihood_ratio(col("toxic"), n_toxic) + log_likelihood_ratio(
        col("clean"), n_clean
    )
    high_lift = counts.filter(
        col("toxic") / n_toxic >= _MIN_LIFT * col("clean") / n_clean
    )
    selected = (
        high_lift.filter(llr >= math.log(n_toxic + n_clean))
        .orderBy(llr.desc(), "feature")
        .limit(max_markers)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _flags_to_grades(
    flags: np.ndarray, marker_counts: np.ndarray, copies: np.ndarray, levels: int
) -> np.ndarray:
    """Bin flagged examples into grades 1 to ``levels`` by marker count quantile."""
    flagged_counts = np.repeat(marker_counts, copies * flags)
    if not len(flagged_counts):
        return flags
    return flags * (
        1
        + np.searchsorted(
            np.quantile(flagged_counts, np.arange(1, levels) / levels), marker_counts
        )
    )


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    flag_levels: int | None = None,
    max_examples: int = 50_000,
    max_markers: int = 4096,
    seed: int = 0,
) -> SeverityModel:
    """Train a severity model on labelled documents. Training is deterministic for a given input and seed.

    Labels with a null id or grade, labels without a matching document, and null texts are ignored. Duplicate texts
    count as one example, and conflicting labels resolve to the highest grade. Unless there are both clean and toxic
    examples, no markers are selected and every text gets the same prediction. With no examples, that is grade 0.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and the grade column.
        grade: Name of the integer severity column, where 0 means clean.
        flag_levels: For binary labels, the number of grades to split toxic examples into, based on their
            marker counts.
        max_examples: Maximum number of labelled documents to sample for training.
        max_markers: Maximum number of marker features in the model.
        seed: Random seed for sampling.
    """
    with Workspace(documents.sparkSession, "examples") as workspace:
        examples = workspace.hold(
            _sample_examples(documents, labels, grade, max_examples, seed)
        )
        markers = _select_markers(examples, max_markers)

        @arrow_udf("array<int>")
        def extract_markers(text: pa.Array) -> pa.Array:
            rows, indices = _find_markers(text, markers)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(text))),
                indices.astype(np.int32),
            )

        sparse = (
            examples.select(extract_markers("text").alias("markers"), "grade")
            .groupBy("markers", "grade")
            .count()
        )
        sparse = (
            sparse.withColumn("order", xxhash64("markers", "grade"))
            .toArrow()
            .sort_by("order")
        )

    counts = pc.list_value_length(sparse["markers"]).to_numpy()
    copies = sparse["count"].to_numpy()
    targets = sparse["grade"].to_numpy()
    grades, ranks = np.unique(
        (
            _flags_to_grades(np.sign(targets), counts, copies, flag_levels)
            if flag_levels
            else targets
        ),
        return_inverse=True,
    )
    rows = np.repeat(np.arange(len(counts)), counts)
    features = pc.list_flatten(sparse["markers"]).to_numpy()
    regression = fit_ordinal(Examples(rows, features, ranks, copies), len(markers))
    return SeverityModel(
        markers, regression, grades if len(grades) else np.zeros(1, np.int64)
    )


def _predict_severity(model: SeverityModel) -> Column:
    @arrow_udf("severity double, grade long, toxic_chance double")
    def predict(text: pa.Array) -> pa.Array:
        probs = model.grade_chances(text)
        median = model.grades[(probs.cumsum(axis=1) > 0.5).argmax(axis=1)]
        fields = [
            probs @ model.grades,
            median,
            np.minimum(probs @ (model.grades > 0), 1),
        ]
        return pa.StructArray.from_arrays(fields, ["severity", "grade", "toxic_chance"])

    return predict(make_valid_utf8("text"))


def grade_toxicity(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Grade the full ``text`` of each document without a shuffle.

    Null and empty texts are graded like any text without markers. Duplicate rows get the same result, and empty
    input produces empty output.

    Returns:
        All input rows and columns, plus ``severity`` (expected grade), ``grade`` (median grade), ``toxic_chance``
        (probability of a grade above 0) and ``toxic`` (whether that probability is at least ``threshold``). These
        overwrite existing columns of the same names.
    """
    prediction_col = temp_column_name(documents, "assessment")
    output_cols = {
        name: col(prediction_col)[name]
        for name in ("severity", "grade", "toxic_chance")
    }
    output_cols["toxic"] = output_cols["toxic_chance"] >= threshold
    return (
        documents.withColumn(prediction_col, _predict_severity(model))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that ``grade_toxicity`` would flag as toxic, leaving the columns unchanged."""
    return documents.filter(_predict_severity(model)["toxic_chance"] < threshold)
