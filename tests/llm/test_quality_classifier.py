import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.llm.quality_classifier import (
    fit_discriminant,
    fit_on_texts,
    extract_features,
    score_quality,
)
from crewledger.llm.queries import quality_scores
from crewledger.llm.text_statistics import BASELINE_RATIOS, compute_statistics
from crewledger.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import values

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = (
        quality_scores(spark, f"{data_dir}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, true_positive_rate) = values(
        held_out.groupBy("quality").avg("predicted").toDF("quality", "kept")
    )
    assert false_positive_rate < 0.05 and true_positive_rate > 0.99


def test_held_out_labels_do_not_leak_into_training(
    spark, folder, corpus, quality, tmp_path
):
    rows = quality_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in corpus
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )

    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in quality.items()]
    pq.write_table(
        pa.table({"doc_id": list(quality), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": list(corpus), "text": list(corpus.values())}),
        tmp_path / "documents.parquet",
    )
    retrained_scores = dict(
        values(quality_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert retrained_scores == pytest.approx({row.doc_id: row.score for row in rows})


def test_scores_match_regularized_discriminant_analysis_formula(spark):
    rng = np.random.default_rng(8)
    n_features = len(BASELINE_RATIOS)
    labels = np.arange(300) % 3 > 0
    features = (
        rng.normal(size=(300, n_features))
        @ rng.normal(size=(n_features, n_features))
        * np.where(labels, 1, 1.4)[:, None]
    )
    features_df = create_small_df(
        spark, "doc_id bigint, statistics array<double>", enumerate(features.tolist())
    )
    model = fit_discriminant(
        features_df,
        create_small_df(spark, LABEL_SCHEMA, enumerate(labels.astype(int))),
        0.2,
        0.1,
    )

    groups = features[~labels], features[labels]
    pooled_cov = sum(len(group) * np.cov(group.T, bias=True) for group in groups) / 300
    densities = []
    for group in groups:
        blended_cov = 0.8 * np.cov(group.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.trace(
            blended_cov
        ) / n_features * np.eye(n_features)
        centered = features - group.mean(0)
        mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            len(group) * np.exp(-mahalanobis / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(features) == pytest.approx(
        densities[1] / sum(densities), abs=1e-5
    )


def test_extracting_features_for_labelled_texts_only_gives_same_model(
    spark, folder, corpus
):
    docs, labels = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    features = compute_statistics(pa.array([text or "" for text in corpus.values()]))
    expected = fit_discriminant(extract_features(docs), labels).probabilities(features)
    assert fit_on_texts(docs, labels).probabilities(features) == pytest.approx(expected)


def test_statistics_cover_full_text_and_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 5000),
        generate_text(1, 5000) + " ###" * 500,
    ]
    batch_stats = compute_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        np.concatenate([compute_statistics(pa.array([text])) for text in texts]),
    )
    symbols_index = list(BASELINE_RATIOS).index("symbols")
    assert (
        np.isfinite(batch_stats).all()
        and batch_stats[-1, symbols_index] > 1.5 * batch_stats[-2, symbols_index]
    )


def test_statistics_match_brute_force(corpus):
    def brute_force_statistics(text):
        words = split_words(text)
        word_lengths = [len(word.encode()) for word in words]
        trigrams = list(zip(words, words[1:], words[2:]))
        symbols = r"#$%&*+/<=>@\[\\\]^_`{|}~\x00-\x08\x0e-\x1f\x7f\ufffd"
        char_classes = ["A-Z", "0-9", r""".,;:'"()\-""", "!?", symbols, r" \t-\r"]
        observations = [
            (len(re.findall(f"[{char_class}]", text)), len(text), 200)
            for char_class in char_classes
        ]
        counts = (
            word_lengths.count(1),
            word_lengths.count(2) + word_lengths.count(3),
            sum(map(str.__eq__, words, words[1:])),
        )
        observations += [
            (count, len(words), 30)
            for count in (*counts, len(trigrams) - len(set(trigrams)))
        ]
        smoothed = [
            (n + prior * baseline) / (total + prior)
            for (n, total, prior), baseline in zip(
                observations, BASELINE_RATIOS.values()
            )
        ]
        return np.sqrt(np.array(smoothed) + 0.02)

    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a \ufffd\ufffd",
        *list(corpus.values())[:300],
    ]
    assert compute_statistics(pa.array(texts)) == pytest.approx(
        np.array(list(map(brute_force_statistics, texts)))
    )


def test_scores_every_row_with_edge_case_texts_and_labels(spark):
    # Synthetic data: every other text is deliberately corrupted.
    rows = make_edge_case_rows(
        *(
            generate_text(n, 80) if n % 2 else generate_text(n, 80).replace(" ", "### ")
            for n in range(20)
        )
    )
    rows += [(50, "#$%&"), (51, "\ufffd" * 3000)]
    docs = documents(spark, rows)
    labels = [
        *((n, n % 2) for n in range(1, 10)),
        (2, 0),
        (2, 1),
        (11, None),
        (12, 7),
        (None, 0),
        (999, 1),
    ]
    model = fit_discriminant(
        extract_features(docs), documents(spark, labels, LABEL_SCHEMA)
    )
    assert get_physical_plan(score_quality(docs, model)).count("ArrowEvalPython") == 1
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.report == "mine" for row in scored
    )
    assert all(
        (row.score >= 0.3) == row.doc_id % 2
        for row in scored
        if row.doc_id in range(1, 20)
    )
    assert {
        row.score for row in scored if not any(map(str.isalpha, row.text or ""))
    } == {0}
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 1), (2, 0)], 1 / 2)]
)
def test_insufficient_training_data_gives_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "same"), (2, "same"), (3, "OTHER!"), (4, None)])
    model = fit_discriminant(
        extract_features(docs), create_small_df(spark, LABEL_SCHEMA, labels)
    )
    assert values(score_quality(docs, model), "score") == pytest.approx(
        [0, *[score] * 3]
    )
