from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from crewledger.llm.tokens import read_tokenizer
from crewledger.session import create_small_df
from tests.llm.support import documents, make_edge_case_rows, generate_text, split_words
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_near_dedup import brute_force_clusters, shingles

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def written(spark, output_dir):
    stage_paths = [
        corpus_pipeline.get_completed_stage_path(spark, str(output_dir), name)
        for name, _ in corpus_pipeline.STAGES
    ]
    return [pq.read_table(path).to_pylist() for path in stage_paths]


def get_texts_by_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_each_stage_consumes_previous_stage_output(
    spark, folder, quality, tmp_path, monkeypatch
):
    def fail_while_writing(spark, docs, folder):
        return docs.withColumn("text", raise_error("disk full").cast("string"))

    original_conf = spark.conf.getAll
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [corpus_pipeline.STAGES[0], ("line_dedup", fail_while_writing)],
        )
        corpus_pipeline.run(spark, folder, str(tmp_path))
    packed = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert spark.conf.getAll == original_conf
    filtered, cleaned, deduplicated, mixed, pieces = written(spark, tmp_path)
    for rows in (filtered, cleaned, deduplicated, mixed):
        assert list(rows[0]) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(row["n_chars"] == len(row["text"]) for row in rows)

    filtered_texts = get_texts_by_id(filtered)
    assert (
        np.mean(
            [(doc_id in filtered_texts) == label for doc_id, label in quality.items()]
        )
        > 0.99
    )
    assert get_texts_by_id(cleaned) == {
        doc_id: text
        for doc_id, text, *_ in brute_force_line_dedup(filtered_texts.items())
    }
    cluster_ids = brute_force_clusters(
        {doc_id: shingles(text) for doc_id, text in get_texts_by_id(cleaned).items()}
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        set(cluster_ids.values())
    )
    n_words_before, n_words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert n_words_after == pytest.approx(
        1.5 * n_words_before, abs=len({row["source"] for row in deduplicated})
    )

    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        [row["text"] for row in mixed]
    )
    expected = Counter(
        (row["doc_id"], token)
        for row, encoding in zip(mixed, encodings)
        for token in [*encoding.ids, 0]
    )
    actual = (
        (piece["doc_id"], token)
        for piece in pieces
        for token in np.frombuffer(piece["ids"], "<u4").tolist()
    )
    assert Counter(actual) == expected

    sequence_ids_by_piece = defaultdict(list)
    sequence_ids = {piece["sequence_id"] for piece in pieces}
    for piece in pieces:
        sequence_ids_by_piece[piece["doc_id"], piece["start"], piece["length"]].append(
            piece["sequence_id"]
        )
    gaps = [np.ptp(ids) for ids in sequence_ids_by_piece.values() if len(ids) > 1]
    assert (
        sequence_ids == set(range(len(sequence_ids)))
        and np.median(gaps) > len(sequence_ids) / 5
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, folder, str(tmp_path)).count() == packed.count()


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(generate_text(1, 90), generate_text(2, 90)), []],
    ids=["odd", "empty"],
)
def test_edge_case_and_empty_tables_pass_through_all_stages(spark, tmp_path, rows):
    docs = documents(spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(spark, "doc_id bigint, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    filtered, cleaned, _, mixed, pieces = written(spark, tmp_path / "stages")
    assert (
        len(filtered)
        == len(cleaned)
        == sum(bool(split_words(text)) for _, text in rows)
    )
    assert all(
        list(row) == docs.columns and row["size"] == row["score"] == "mine"
        for row in mixed
    )
    assert {piece["doc_id"] for piece in pieces} == {
        doc_id for doc_id, text in rows if split_words(text)
    }
