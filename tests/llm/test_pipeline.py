from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cartlake.sources.storage import overwrite
from tests.llm.corpora import generate_text, with_colliding_columns
from tests.llm.test_packing import validate_and_count_sequences, tokenizer_file
from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic toxic word and boilerplate footer.
INSULT, FOOTER = "zzyzzx", "All rights reserved."


def write_data_folder(spark, path, rows: list[tuple], labels: list[tuple]) -> str:
    with_colliding_columns(
        create_df(spark, rows, SCHEMA), "kept", "size"
    ).write.parquet(f"{path}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(120)
    } | {120: generate_text(120, 20_000)}
    texts = {
        doc_id: f"{text}\n{FOOTER}" if doc_id < 30 else text
        for doc_id, text in clean_texts.items()
    }
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 50)} {INSULT}" for doc_id in range(200, 230)
    }
    duplicate_texts = {300: clean_texts[50], 301: f"{clean_texts[51]} more"}
    blank_texts = {400: None, 401: "", None: " "}
    texts |= toxic_texts | duplicate_texts | blank_texts | {500: FOOTER}
    rows = [
        (doc_id, text, None, f"s{doc_id % 12}" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(0, 230, 2)]
    folder = write_data_folder(spark, tmp_path, [*rows, rows[60]], labels)

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = overwrite(stage(spark, docs_df, folder), f"{folder}/{name}")
        stage_outputs.append(docs_df.collect())
    non_toxic, cleaned, deduplicated, mixed, pieces = stage_outputs

    assert all(
        list(output[0].asDict()) == corpus_pipeline.COLUMNS
        for output in stage_outputs[:-1]
    )
    assert Counter(row.doc_id for row in non_toxic) == Counter(
        [*texts.keys() - toxic_texts.keys(), 60]
    )
    assert {
        row.doc_id: row.text for row in cleaned
    } == clean_texts | duplicate_texts | blank_texts
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text is not None)
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean_texts, *blank_texts]
    )

    copy_counts = Counter(row.doc_id for row in mixed)
    assert copy_counts.keys() <= clean_texts.keys() and max(copy_counts.values()) == 3
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == copy_counts
    token_ids = defaultdict(bytes)
    for doc_id, _, data in sorted(
        {(piece.doc_id, piece.start, piece.ids) for piece in pieces}
    ):
        token_ids[doc_id] += data
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert all(
        tokenizer.decode(np.frombuffer(data, "<u4")[:-1]) == clean_texts[doc_id]
        for doc_id, data in token_ids.items()
    )
    assert validate_and_count_sequences(pieces, 2048) < len(pieces) / 2


def test_keeps_one_copy_of_syndicated_article(spark, tmp_path):
    article = generate_text(1, 200)
    rows = [(doc_id, article, None, f"s{doc_id}", None) for doc_id in range(12)]
    cleaned_df = corpus_pipeline.without_boilerplate(
        spark, create_df(spark, rows, SCHEMA), str(tmp_path)
    )
    deduplicated_df = corpus_pipeline.without_near_duplicates(
        spark, overwrite(cleaned_df, f"{tmp_path}/trimmed"), str(tmp_path)
    )
    assert [(row.doc_id, row.text) for row in deduplicated_df.collect()] == [
        (0, article)
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], []))
    assert pieces_df.collect() == []
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
