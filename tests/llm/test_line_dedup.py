import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from crewledger.llm.line_dedup import (
    LineIndex,
    LineDedupSettings,
    drop_common_lines,
    hash_lines,
)
from crewledger.llm.queries import common_line_removal
from crewledger.sources import files
from tests.llm.support import documents, make_edge_case_rows, get_physical_plan
from tests.support import values


def brute_force_line_dedup(rows, min_chars=40, min_docs=5):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-(2**63) if doc_id is None else doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    shared_lines = [
        f"Shared line {number:02} " + "😀é"[number % 2] * (23 + number % 4)
        for number in range(60)
    ]
    formatters = [str, str.upper, " \t{}\r".format, "\xa0{}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(shared_lines))
            for _ in range(rng.randint(1, 9))
        )
        for _ in range(110)
    ]
    rows = make_edge_case_rows(*texts)
    docs = documents(spark, rows)
    cleaned = drop_common_lines(docs, LineDedupSettings(fan_in=2, buckets=3), batches=5)
    expected = list(brute_force_line_dedup(rows))
    assert Counter(
        values(cleaned, "doc_id", "text", "n_lines", "n_dropped")
    ) == Counter(expected)
    assert any(text == "" and n_dropped for _, text, _, n_dropped in expected)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]


def test_corpus_matches_brute_force(spark, folder, corpus):
    assert values(common_line_removal(spark, folder)) == [
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in brute_force_line_dedup(
            sorted(corpus.items())
        )
    ]


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_index_updates_incrementally_and_recovers_from_failed_batch(
    spark, tmp_path, monkeypatch
):
    def add_batch(*rows):
        index = LineIndex(
            spark,
            str(tmp_path),
            LineDedupSettings(min_chars=1, min_docs=3, fan_in=2, buckets=2),
        )
        return values(index.add(documents(spark, rows)), "text"), [
            run.level for run in index.runs
        ]

    assert add_batch((1, "menu\none")) == (["menu\none"], [0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        add_batch((2, "Menu\ntwo"))
    assert (
        add_batch((2, "Menu\ntwo"))
        == add_batch((2, "Menu\ntwo"))
        == (["Menu\ntwo"], [1])
    )
    assert add_batch((3, "three\nMENU")) == (["three"], [1, 0])

    for file in tmp_path.glob("run-*/*.parquet"):
        hashes = pq.read_table(file)["high"].to_pylist()
        assert hashes == sorted(hashes)
    assert spark.catalog.listTables(pattern="line_run*") == []


def test_known_common_lines_are_not_reindexed_and_runs_are_not_shuffled(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path), LineDedupSettings(min_chars=1, min_docs=2))
    index.add_lines(hash_lines(documents(spark, [(1, "menu\nrare"), (2, "menu")]), 1))
    entries = index.unsettled_entries(
        hash_lines(documents(spark, [(3, "menu\nrare"), (4, "new")]), 1)
    )
    plan = get_physical_plan(entries)
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 2
    assert entries.count() == 2
