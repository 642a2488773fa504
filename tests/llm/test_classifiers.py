"""Test toxicity and quality scores against brute-force references and held-out data. Insults and spam are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailmark.llm import quality, queries
from tailmark.llm import toxicity as toxicity_module
from tailmark.llm.kneser_ney import Smoothing
from tailmark.llm.quality_features import Features
from tailmark.llm.tables import QUALITY_SPLIT, TOXICITY_SPLIT
from tailmark.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.corpora import (
    STOP_WORDS,
    VOCABULARY,
    documents,
    make_edge_case_texts,
    prose,
    insert_insults,
    words,
)
from tests.rows import create_df, collect_as_dict

LABELS_SCHEMA = "doc_id bigint, label int"
INVALID_LABELS = [(None, 1), (1, None), (2, 0), (2, 1), (3, 7), (10**9, 1)]


def comment(doc_id: int) -> str:
    """Generate a comment. One in eight has insults; another has a toxic phrase whose words the rest use separately."""
    text = prose(doc_id, 30 + doc_id % 200)
    if doc_id % 8 == 4:
        return insert_insults(text, doc_id, ["get lost"])
    text = insert_insults(
        insert_insults(text, doc_id, ["get"]), -doc_id - 1, ["lost"]
    ).replace("get lost", "get it lost")
    return insert_insults(text, doc_id) if doc_id % 8 == 0 else text


@pytest.fixture(scope="module")
def toxicity(spark):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            *((doc_id, int(doc_id % 4 == 0)) for doc_id in [*range(400), 8]),
            *INVALID_LABELS,
        ],
    )
    return fit_toxicity(
        documents(spark, {doc_id: comment(doc_id) for doc_id in range(400)}), labels_df
    )


def test_classifies_held_out_documents_of_any_length(spark, toxicity):
    texts = (
        {doc_id: comment(doc_id) for doc_id in range(1000, 1200)}
        | make_edge_case_texts(1)
        | {None: "plain"}
    )
    texts[2000] = f"{prose(5, 3000)} {insert_insults(prose(6, 10), 1)}"
    docs_df = documents(spark, [*texts.items(), (1001, texts[1001])])
    scores = collect_as_dict(score_toxicity(docs_df, toxicity), "doc_id", "score")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        *range(1000, 1200, 4),
        2000,
    }
    assert all(0 < score < 1 for score in scores.values()) and scores[1] == scores[2]
    non_toxic_df = drop_toxic(docs_df, toxicity)
    assert (
        non_toxic_df.columns == docs_df.columns
        and non_toxic_df.count() == len(texts) + 1 - 51
    )


def test_detects_unseen_insult_variants_by_stem(spark):
    def make_inflected_text(doc_id: int) -> str:
        return (
            insert_insults(
                prose(doc_id), doc_id, [f"snarf{doc_id}{suffix}" for suffix in "abc"]
            )
            if doc_id % 4
            else prose(doc_id)
        )

    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    )
    model = fit_toxicity(
        documents(spark, {doc_id: make_inflected_text(doc_id) for doc_id in range(80)}),
        labels_df,
    )
    non_toxic_df = drop_toxic(
        documents(
            spark, {doc_id: make_inflected_text(doc_id) for doc_id in range(900, 940)}
        ),
        model,
    )
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == list(
        range(900, 940, 4)
    )


@pytest.mark.parametrize("n_texts, n_copies", [(60, 1), (1, 1500)])
def test_learns_frequent_toxic_phrase_despite_some_non_toxic_uses(
    spark, n_texts, n_copies
):
    def make_toxic_text(seed: int) -> str:
        return f"{prose(seed, 10)} get lost {prose(seed + 10**6, 10)}"

    def make_non_toxic_text(seed: int) -> str:
        return f"{prose(seed, 7)} get {prose(seed + 10**6, 7)} lost {prose(seed + 2 * 10**6, 6)}"

    texts = [
        *map(make_toxic_text, range(3000)),
        *map(make_non_toxic_text, range(3000, 6000)),
    ]
    texts += [make_toxic_text(6000 + i) for i in range(n_texts)] * n_copies
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 3000)) for doc_id in range(len(texts))],
    )
    model = fit_toxicity(documents(spark, dict(enumerate(texts))), labels_df)
    held_out_df = documents(
        spark,
        {
            doc_id: (
                make_toxic_text(doc_id) if doc_id % 2 else make_non_toxic_text(doc_id)
            )
            for doc_id in range(9000, 9040)
        },
    )
    assert sorted(
        row.doc_id for row in drop_toxic(held_out_df, model).collect()
    ) == list(range(9000, 9040, 2))


@pytest.mark.parametrize(("discount", "piece_weights"), [(1.0, 10**6), (0.75, 6000)])
def test_log_ratios_match_brute_force_regardless_of_model_sharding(
    spark, monkeypatch, discount, piece_weights
):
    monkeypatch.setattr(toxicity_module, "PIECE_WEIGHTS", piece_weights)
    examples = [
        (comment(doc_id % 90), int(doc_id % 90 % 4 == 0)) for doc_id in range(100)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
    )
    docs_df = documents(
        spark, {doc_id: text for doc_id, (text, _) in enumerate(examples)}
    )
    model = fit_toxicity(docs_df, labels_df, smoothing=Smoothing(discount))
    texts = {
        doc_id: comment(doc_id) for doc_id in range(80, 120)
    } | make_edge_case_texts(1, long_words=500)
    actual = collect_as_dict(
        model.log_ratios(documents(spark, [*texts.items(), (80, texts[80])])),
        "row.doc_id",
        "ratio",
    )
    reference_model = brute_force.KneserNey(examples, discount)
    assert actual == pytest.approx(
        {doc_id: reference_model.log_ratio(text) for doc_id, text in texts.items()},
        rel=1e-5,
        abs=1e-8,
    )
    assert len({actual[doc_id] for doc_id in range(80, 120)}) == 40 and (
        len(model.pieces) > 1
    ) == (discount < 1)


def test_next_token_probabilities_sum_to_one_for_each_class():
    model = brute_force.KneserNey(
        [(comment(doc_id), int(doc_id % 4 == 0)) for doc_id in range(12)]
    )
    vocabulary = model.votes[1]
    oov_mass = 1 - sum(model.chances(1, word) for word in vocabulary)
    assert (0 < oov_mass).all() and (oov_mass < 1).all()
    for context in (b"", b"get", b"the", *list(vocabulary)[:20]):
        in_vocab_mass = sum(model.chances(0, (context, word)) for word in vocabulary)
        assert in_vocab_mass + oov_mass * model.kinds[context] / model.totals[
            context
        ] == pytest.approx([1, 1])


@pytest.mark.parametrize(
    ("job", "split"),
    [
        (queries.toxicity_scores, TOXICITY_SPLIT),
        (queries.quality_scores, QUALITY_SPLIT),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job, split):
    documents(spark, {doc_id: comment(doc_id) for doc_id in range(120)}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = []
    for is_flipped in (F.lit(False), split.held_out()):
        label = (F.expr("doc_id % 4 = 0") != is_flipped).cast("int")
        labels_df = spark.range(120).toDF("doc_id").withColumn(split.column, label)
        labels_df.write.parquet(f"{tmp_path}/labels.parquet", "overwrite")
        scores.append(collect_as_dict(job(spark, str(tmp_path)), "doc_id", "score"))
    assert (
        scores[0] == pytest.approx(scores[1], abs=1e-9)
        and len(set(scores[0].values())) > 50
    )


@pytest.mark.parametrize("texts", [{}, {1: "grubnik", 2: None}])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, texts):
    docs_df = documents(spark, texts)
    labels_df = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in texts])
    assert drop_toxic(docs_df, fit_toxicity(docs_df, labels_df)).count() == len(texts)
    ranked_df = quality.rank_documents(
        docs_df, quality.fit_ranker(docs_df, quality.preferences_from_labels(labels_df))
    )
    assert quality.score_quality(
        ranked_df, quality.find_best_quantile(ranked_df, labels_df)
    ).filter("kept").count() == len(texts)


def make_page(doc_id: int) -> str:
    """Generate page text. Every fifth page is one of four types of spam."""
    tokens = words(doc_id, 30 + doc_id % 150)
    spam_variants = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        "### ".join(tokens),
        " ".join([tokens[0]] * len(tokens)),
    ]
    return " ".join(tokens) if doc_id % 5 else spam_variants[doc_id // 5 % 4]


def test_learns_quality_from_labels_and_applies_quantile_threshold(spark):
    texts = {doc_id: make_page(doc_id) for doc_id in range(500)} | make_edge_case_texts(
        1000
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)), *INVALID_LABELS],
    )
    docs_df = documents(spark, [*texts.items(), (301, texts[301]), (None, texts[302])])
    ranked_df = quality.rank_documents(
        docs_df, quality.fit_ranker(docs_df, quality.preferences_from_labels(labels_df))
    )
    quantile = quality.find_best_quantile(ranked_df, labels_df)
    rows = quality.score_quality(ranked_df, quantile, pass_mark=0.7).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert quantile == pytest.approx(0.2, abs=0.015) and len(rows) == len(texts) + 2
    assert [scores[doc_id] >= 0.7 for doc_id in range(300, 500)] == [
        doc_id % 5 > 0 for doc_id in range(300, 500)
    ]
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.7) for row in rows)
    assert scores[1000] == scores[1001] and scores[None] == scores[302]


def test_recovers_strengths_from_noisy_pairwise_preferences(spark):
    """Simulated raters prefer the text with fewer symbols, with a probability that increases with the difference."""
    rng = random.Random(1)
    texts = {
        doc_id: prose(doc_id, 100).replace(" ", "# ", doc_id) for doc_id in range(100)
    }
    pairs = [rng.sample(range(100), 2) for _ in range(3000)]
    preferences = [
        (a, b) if rng.random() < 1 / (1 + np.exp((a - b) / 15)) else (b, a)
        for a, b in pairs
    ]
    docs_df = documents(spark, texts)
    ranker = quality.fit_ranker(
        docs_df,
        create_df(
            spark, "winner long, loser long", [*preferences, (None, 1), (1, 777)]
        ),
    )
    actual = collect_as_dict(
        quality.score_quality(quality.rank_documents(docs_df, ranker), 0.25),
        "doc_id",
        "strength",
        "kept",
    )
    assert np.polyfit(list(actual), [strength for strength, _ in actual.values()], 1)[
        0
    ] == pytest.approx(-1 / 15, 0.15)
    assert sum(is_kept for _, is_kept in actual.values()) == 75


def make_topic_text(doc_id: int) -> str:
    """Generate text for which odd and even IDs differ only in which half of the vocabulary they sample."""
    rng = random.Random(doc_id)
    topic_vocabulary = random.Random(0).sample(VOCABULARY, 1200)[doc_id % 2 :: 2]
    return " ".join(
        rng.choice(STOP_WORDS if rng.random() < 0.3 else topic_vocabulary)
        for _ in range(rng.randrange(30, 120))
    )


def test_separates_classes_that_differ_only_in_vocabulary(spark):
    docs_df = documents(
        spark, {doc_id: make_topic_text(doc_id) for doc_id in range(500)}
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(300)]
    )
    ranked_df = quality.rank_documents(
        docs_df, quality.fit_ranker(docs_df, quality.preferences_from_labels(labels_df))
    )
    predictions = collect_as_dict(
        quality.score_quality(
            ranked_df, quality.find_best_quantile(ranked_df, labels_df)
        ),
        "doc_id",
        "kept",
    )
    assert sum(predictions[doc_id] == doc_id % 2 for doc_id in range(300, 500)) >= 196


def test_weights_match_logistic_regression_on_pairwise_differences(spark):
    rng = random.Random(2)
    texts = [prose(doc_id, 5 + doc_id % 7) for doc_id in range(24)]
    pairs = list({tuple(rng.sample(range(24), 2)) for _ in range(150)})
    docs_df = documents(spark, dict(enumerate(texts)))
    ranker = quality.fit_ranker(
        docs_df, create_df(spark, "winner long, loser long", pairs)
    )
    features = Features.of(pa.array(texts))
    unique_terms = np.unique(features.terms)
    term_vectors = [
        np.isin(unique_terms, terms) / np.sqrt(len(terms))
        for terms in np.split(features.terms, features.offsets[1:-1])
    ]
    feature_matrix = np.hstack([ranker.ramps(features.measures), term_vectors])
    differences = np.array(
        [feature_matrix[winner] - feature_matrix[loser] for winner, loser in pairs]
    )
    weights = np.zeros(feature_matrix.shape[1])
    for _ in range(20):
        misrank_probs = 1 / (1 + np.exp(differences @ weights))
        hessian = differences.T * (
            misrank_probs * (1 - misrank_probs)
        ) @ differences + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, differences.T @ misrank_probs - 0.1 * weights
        )
    assert np.r_[ranker.weights, ranker.term_weights[unique_terms]] == pytest.approx(
        weights, abs=0.01
    )
