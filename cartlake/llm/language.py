"""Byte-level language identification.

Each text is split into windows that cover it completely. A bidirectional GRU (see ``gru``) predicts language
probabilities for every byte. Averaging them over letter bytes gives the document-level probabilities, and runs of
per-byte predictions show where a text switches language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    explode,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from cartlake.llm.batches import Texts, concat_ranges, to_list_column, run_start_mask
from cartlake.llm.gru import PADDING, ByteGru, train_network
from cartlake.llm.model_files import load_arrays, save_arrays
from cartlake.llm.tables import temp_column_name

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_BATCH_SIZE = 512


def _iter_window_batches(
    texts: Texts, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into windows and yield batches of tokens, shaped (position, window), with their text indices."""
    window_counts = -(-np.diff(texts.bounds) // window_size)
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = texts.bounds[text_idx] + concat_ranges(window_counts) * window_size
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
        positions = starts[batch] + np.arange(window_size)[:, None]
        tokens = texts.data.take(positions, mode="clip").astype(np.int16)
        tokens[positions >= texts.bounds[text_idx[batch] + 1]] = PADDING
        yield tokens, text_idx[batch]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the network, the language of each class, and the training window size."""

    languages: tuple[str, ...]
    network: ByteGru
    window: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, for inference on unlabelled corpora."""
        save_arrays(
            spark,
            path,
            languages=self.languages,
            window=self.window,
            **self.network._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(spark, path)
        network = ByteGru(*map(arrays.get, ByteGru._fields))
        return cls(tuple(arrays["languages"].tolist()), network, int(arrays["window"]))

    def pooled(self, texts: Texts) -> np.ndarray:
        """Return probabilities with shape (text, language), mean-pooled over ASCII letters and all non-ASCII bytes."""
        sums = np.zeros((len(texts.bounds) - 1, len(self.languages)))
        is_letter = np.array(
            [*(byte > 127 or chr(byte).isalpha() for byte in range(PADDING)), False],
            np.float32,
        )
        for tokens, text_idx in _iter_window_batches(texts, self.window):
            np.add.at(
                sums,
                text_idx,
                np.einsum(
                    "plw,pw->wl", self.network.probabilities(tokens), is_letter[tokens]
                ),
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)

    def labels(self, texts: Texts) -> np.ndarray:
        """Return the index of the most probable language for every byte."""
        labels = [
            self.network.probabilities(tokens)
            .argmax(axis=1)
            .T[tokens.T != PADDING]
            .astype(np.int16)
            for tokens, _ in _iter_window_batches(texts, self.window)
        ]
        return np.concatenate([np.empty(0, np.int16), *labels])


def _sample_windows(
    examples: DataFrame, window_size: int, max_windows: int, seed: int
) -> pa.Table:
    """Sample up to ``max_windows`` windows at random offsets, roughly balanced across languages.

    The counts collected to the driver are small: one row per language.
    """
    counts = dict(examples.groupBy("lang").count().collect())
    rates = lit([max_windows / len(counts) / count for count in counts.values()]).cast(
        "array<double>"
    )
    rate = map_from_arrays(lit([*counts]).cast("array<string>"), rates)[col("lang")]
    hashed = examples.select(
        "lang", col("text").cast("binary"), xxhash64("text", lit(seed)).alias("draw")
    )
    n_offsets = greatest(length("text") - window_size + 1, lit(1))
    n_windows = floor(rate + pmod("draw", lit(1 << 40)) / (1 << 40))
    sampled = hashed.filter(n_windows > 0).withColumn(
        "pick", explode(sequence(lit(1), n_windows))
    )
    window_hash = xxhash64("draw", "pick")
    text = substring(
        "text", (pmod(window_hash, n_offsets) + 1).cast("int"), window_size
    )
    windows = sampled.select(window_hash.alias("order"), "lang", text.alias("text"))
    return (
        windows.distinct().orderBy("order", "lang", "text").limit(max_windows).toArrow()
    )


def train_language_model(
    documents: DataFrame,
    max_windows: int = 40_000,
    window_size: int = 64,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``. Training is deterministic for the same rows and seed.

    Rows with a null language or no letters are ignored, and duplicate texts contribute only once. If no rows
    remain, the model predicts only ``und``.

    Args:
        documents: Labelled training data. Other columns are ignored.
        max_windows: Maximum number of training windows, sampled across all rows and the full length of each text.
        window_size: Input sequence length in bytes.
        units: Hidden state size per direction.
        steps: Number of gradient steps.
        seed: Random seed for sampling, weight initialisation and batch selection.
    """
    examples = documents.select(col("lang").cast("string"), "text")
    examples = examples.filter(isnotnull("lang") & col("text").rlike(_LETTER))
    sample = _sample_windows(examples, window_size, max_windows, seed)
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,),
            ByteGru.untrained(1, units, np.random.default_rng(seed)),
            window_size,
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    tokens = np.hstack(
        [
            batch
            for batch, _ in _iter_window_batches(
                Texts.of(sample["text"].combine_chunks()), window_size
            )
        ]
    )
    return LanguageModel(
        tuple(languages), train_network(tokens, labels, units, steps, seed), window_size
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text alone, without a shuffle.

    Null texts and texts with no letters get ``und`` with a score of 0. Ties resolve to the first language in code
    point order. Duplicate rows get the same prediction, and empty input returns an empty DataFrame.

    Returns:
        All input rows and columns, plus ``lang_pred`` and its probability as ``score``. Existing columns with
        these names are overwritten.
    """

    @arrow_udf("array<double>")
    def predict_probs(text: pa.Array) -> pa.Array:
        return to_list_column(model.pooled(Texts.of(text)))

    probs_col = temp_column_name(documents, "chances")
    max_prob = array_max(probs_col)
    language = element_at(
        lit(list(model.languages)), array_position(probs_col, max_prob).cast("int")
    )
    is_known = col("text").rlike(_LETTER) & (language != UNDETERMINED)
    output_cols = {
        "lang_pred": when(is_known, language).otherwise(UNDETERMINED),
        "score": when(is_known, max_prob).otherwise(0.0),
    }
    return (
        documents.withColumn(probs_col, predict_probs(col("text").cast("binary")))
        .withColumns(output_cols)
        .drop(probs_col)
    )


def with_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_spans``: the UTF-8 byte ranges ``[start, end)`` with a single predicted ``lang``.

    The spans cover the text with no gaps or overlaps. Null and empty texts have no spans.
    """

    @arrow_udf("array<struct<start: long, end: long, lang: string>>")
    def predict_spans(text: pa.Array) -> pa.Array:
        texts = Texts.of(text)
        labels = model.labels(texts)
        bounds = np.union1d(np.flatnonzero(run_start_mask(labels)), texts.bounds)
        offsets = texts.bounds[texts.text_at(bounds[:-1])]
        fields = [
            bounds[:-1] - offsets,
            bounds[1:] - offsets,
            pa.array(model.languages).take(labels[bounds[:-1]]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return pa.ListArray.from_arrays(np.searchsorted(bounds, texts.bounds), spans)

    return documents.withColumn("lang_spans", predict_spans(col("text").cast("binary")))
