"""Tests for each stage of the corpus pipeline. The credential used here is fake."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from siftwork.llm.tables import DOCUMENTS, LABELS
from siftwork.runtime import materialize
from tests.helpers import write_table_rows, read_table_rows
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.llm.test_packing import group_contiguous_pieces, tokenize_texts, vocabulary


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 40, language), language)
        for i, language in enumerate(["kal", "vør"] * 100)
    ]
    rows += [
        (200 + i, f"{generate_text(rng, 40, language)} grr argh", language)
        for i, _, language in rows[:100]
    ]
    labels = [{"doc_id": i, "quality": 1, "toxic": int(i >= 200)} for i in range(300)]
    write_table_rows(LABELS, labels, LABELS.location(tmp_path))
    text_with_secret = f"{generate_text(rng, 40)} password = 'correct-horse'"
    rows += [
        (301, None, "kal"),
        (302, "", None),
        (303, "12 34", "kal"),
        (304, f"{rows[0][1]} ka", "kal"),
        rows[1],
    ]
    rows += [
        (305, text_with_secret, None),
        (None, generate_text(rng, 40), "kal"),
        (306, generate_text(rng, 5000), "kal"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    docs = add_conflicting_columns(
        docs, "score", "rejected", "secrets", "redacted_text", "copies", "ids"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(docs.collect())
    identified, deduplicated, redacted, mixed = (
        {row.doc_id: row for row in output} for output in stage_outputs
    )
    assert {row[0] for row in rows} - set(identified) == {301, 302, 303}
    assert set(identified) - set(deduplicated) == {304} and len(
        stage_outputs[1]
    ) == len(deduplicated)
    assert [
        doc_id for doc_id in deduplicated if deduplicated[doc_id] != redacted[doc_id]
    ] == [305]
    assert redacted[305].text == text_with_secret.replace("correct-horse", "[REDACTED]")
    assert redacted[305].n_chars == len(redacted[305].text)
    assert (
        len(set(mixed) & set(range(200))) > 195
        and len(set(mixed) & set(range(200, 300))) < 25
    )
    pieces_by_doc = group_contiguous_pieces(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect(),
        "doc_id",
        "start",
    )
    packed = {
        doc_id: np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert packed == dict(
        zip(mixed, tokenize_texts(vocabulary(), [row.text for row in mixed.values()]))
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        write_table_rows(table, [], table.location(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filters_and_packs_sample_corpus(spark, small_folder):
    pieces_by_doc = group_contiguous_pieces(
        corpus_pipeline.run(spark, small_folder).collect(), "doc_id", "start"
    )
    input_doc_ids = {row["doc_id"] for row in read_table_rows(DOCUMENTS, small_folder)}
    assert set(pieces_by_doc) < input_doc_ids and len(pieces_by_doc) > 0.6 * len(
        input_doc_ids
    )
    assert all(
        sum(row.length for row in pieces) == pieces[0].doc_tokens
        for pieces in pieces_by_doc.values()
    )
