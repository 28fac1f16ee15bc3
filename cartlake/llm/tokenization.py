"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from cartlake.llm.batches import (
    Texts,
    to_binary_column,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    release_memory,
)

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_WORD_BATCH_SIZE = 256


class BatchEncoder:
    """Produces the same ids as the wrapped tokenizer, but encodes each distinct word only once per batch.

    A byte-level tokenizer never merges a space with the preceding text if a non-whitespace character follows it,
    so texts can be split into words at those spaces without changing the token ids. For any other kind of
    tokenizer, texts are not split.
    """

    def __init__(self, description: str):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(description)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                config["model"].get(option)
                for option in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and not any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added_tokens
            )
        )
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            _WIDE_SPACE_LEADS + [token["content"].encode()[0] for token in added_tokens]
        ] = False
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._widths = np.zeros(max(token_lengths) + 1, np.int64)
        self._widths[list(token_lengths)] = list(token_lengths.values())

    def _encode_each(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text and return the concatenated token ids and per-text offsets."""
        ids, counts = [], []
        for chunk in texts.portions(1 << 14):
            strings = to_binary_column(*chunk).view(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(counts)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split positions, with one extra entry for the end of the text."""
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_start[spaces] = self._opens_word[data[1:][spaces]]
        return is_start

    def _words(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split texts into an array of words and return it with each text's offset into it."""
        splits = self._word_starts(texts.data)
        splits[texts.bounds] = True
        splits = np.flatnonzero(splits)
        return to_binary_column(texts.data, splits), np.searchsorted(
            splits, texts.bounds
        )

    def encode(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield concatenated token ids and per-text offsets for each chunk of texts, in input order."""
        if not self._by_words or not len(texts.data):
            yield from map(self._encode_each, texts.portions())
            return
        word_chunks, text_offsets = zip(*map(self._words, texts.portions()))
        dict_encoded = pa.chunked_array(word_chunks).dictionary_encode()
        vocab = Texts.of(dict_encoded.chunk(0).dictionary)
        word_ids = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
        del word_chunks
        release_memory()

        # Batch words that start at a safe split into one string, then recover word boundaries from token byte lengths.
        can_concat = self._word_starts(vocab.data)[vocab.bounds] & (
            np.diff(vocab.bounds, append=0) > 1
        )
        can_concat[::_WORD_BATCH_SIZE] = False
        ids, _ = self._encode_each(Texts(vocab.data, vocab.bounds[~can_concat]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._widths[ids]), vocab.bounds
        )

        for offsets in text_offsets:
            chunk_word_ids = word_ids[: offsets[-1]].to_numpy()
            word_ids = word_ids[offsets[-1] :]
            starts = token_offsets[chunk_word_ids]
            counts = token_offsets[1:][chunk_word_ids] - starts
            yield ids[
                np.repeat(starts, counts) + concat_ranges(counts)
            ], lengths_to_offsets(counts)[offsets]


def tokenize_to_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    A document's first piece holds the remainder, and all others are full. A null or empty text produces one piece
    containing only the EOS token. Every row produces its own pieces, including duplicates and rows with null ids.
    Other columns are ignored, and empty input produces empty output.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver. Defaults to ``byte_bpe_50k.json`` in the
            directory given by the ``TOKENIZER_DIR`` environment variable.
        capacity: Maximum number of tokens per piece.
        eos_token_id: Token id that marks the end of a document.

    Returns:
        One row per piece, with ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset within the
        document, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in filter(len, batches):
            encoder = encoder or BatchEncoder(tokenizer_json.value)
            row_offset = 0
            for ids, doc_offsets in encoder.encode(Texts.of(batch["text"])):
                doc_lengths = np.diff(doc_offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                row_ids = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_lengths = np.where(
                    run_start_mask(row_ids),
                    (doc_lengths[row_ids] - 1) % capacity + 1,
                    capacity,
                )
                piece_offsets = lengths_to_offsets(piece_lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + row_ids),
                        "piece": concat_ranges(piece_counts).astype(np.int32),
                        "start": piece_offsets[:-1]
                        - lengths_to_offsets(doc_lengths)[row_ids],
                        "length": piece_lengths,
                        "ids": to_binary_column(
                            np.insert(ids, doc_offsets[1:], eos_token_id), piece_offsets
                        ),
                    }
                )
                row_offset += len(doc_lengths)
            release_memory()

    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )
