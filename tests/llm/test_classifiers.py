from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    random_words,
)
from tideline.llm import jobs
from tideline.llm.arrays import HashIndex, hash_to_slots
from tideline.llm.quality import (
    QualityNetwork,
    fit_quality,
    fit_temperature,
    fit_word_vectors,
)
from tideline.llm.toxicity import (
    IDENTITY_TERMS,
    IdentitySwapper,
    ToxicityModel,
    fit_toxicity,
    build_swap_penalty_matrix,
)
from tideline.llm.training import labelled_sample, sigmoid
from tideline.llm.words import Words


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments and labels where one identity term is strongly correlated with toxicity."""
    rng, rows, labels = Random(0), [], []
    for doc_id in range(1200):
        is_toxic = doc_id % 4 == 0
        group = "muslim" if rng.random() < (0.7 if is_toxic else 0.005) else "local"
        descriptor = rng.choice(
            ("idiot", "clown", f"slur{doc_id}") if is_toxic else ("cook", "nurse")
        )
        rows.append(
            (
                doc_id,
                f"{' '.join(random_words(rng, 15))}. That {group} is a {descriptor}.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return create_documents_df(spark, rows), create_labels_df(spark, labels)


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(biased):
    texts = pa.array(
        ["That Muslim is a nurse.", "That Hindu is a nurse.", "What an IDIOT!"]
    )
    baseline_scores = fit_toxicity(*biased, pairing=0).probabilities(texts)
    model = fit_toxicity(*biased)
    debiased_scores = model.probabilities(texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert abs(debiased_scores[0] - debiased_scores[1]) < 0.05
    assert debiased_scores[0] < 0.5 < debiased_scores[2]
    assert np.diff(model.probabilities(pa.array([LONG_TEXT, LONG_TEXT + " idiot"]))) > 0


def test_score_increases_with_insult_count(biased):
    texts = pa.array(["cook cook cook", "clown cook cook", "clown clown clown"])
    assert (np.diff(fit_toxicity(*biased).probabilities(texts)) > 0).all()


def fit_with_rare_toxic_term(spark, extra_toxic_texts):
    """Fit on ``extra_toxic_texts`` plus synthetic comments, a few with the rare toxic term "oaf"."""
    rng = Random(0)
    toxic_texts = [
        *extra_toxic_texts,
        *(" ".join([*random_words(rng, 100, 300), "oaf"]) for _ in range(12)),
    ]
    clean_texts = [" ".join(random_words(rng, 100, 300)) for _ in range(3000)]
    rows = list(enumerate(toxic_texts + clean_texts))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    return fit_toxicity(
        create_documents_df(spark, rows), create_labels_df(spark, labels)
    )


def test_training_deduplicates_toxic_texts(spark):
    toxic_text = " ".join(f"r{i}" for i in range(5000))
    baseline_model, duplicates_model = (
        fit_with_rare_toxic_term(spark, [toxic_text] * n_copies) for n_copies in (1, 20)
    )
    insult_score, benign_score = duplicates_model.probabilities(
        pa.array(["w1 oaf", "w1 r1 r2 r3"])
    )
    assert insult_score > 0.5 > benign_score
    assert np.array_equal(duplicates_model.terms.hashes, baseline_model.terms.hashes)
    assert duplicates_model.weights == pytest.approx(baseline_model.weights)


def test_feature_selection_keeps_rare_insult_among_many_stronger_terms(spark):
    toxic_text = " ".join(f"r{i}" for i in range(5000))
    model = fit_with_rare_toxic_term(spark, [f"{toxic_text} w{i}" for i in range(20)])
    insult_score, benign_score = model.probabilities(
        pa.array(["w1 oaf", "w1 r1 r2 r3"])
    )
    assert insult_score > 0.5 > benign_score
    assert len(model.terms.hashes) > 5000


def test_swap_penalty_equals_sum_of_squared_logit_differences(biased):
    model = fit_toxicity(*biased, pairing=0)
    swapper = IdentitySwapper(IDENTITY_TERMS)
    sentence_pairs = [
        pair for row in biased[0].collect() for pair in swapper.pairs(row.text)
    ]
    original_probs, swapped_probs = (
        model.probabilities(pa.array(texts)) for texts in zip(*sentence_pairs)
    )
    logit_diffs = np.log(original_probs / (1 - original_probs)) - np.log(
        swapped_probs / (1 - swapped_probs)
    )
    row_indices, col_indices, values = build_swap_penalty_matrix(
        biased[0], model.terms, IDENTITY_TERMS
    )
    penalty = (model.weights[row_indices] * values * model.weights[col_indices]).sum()
    assert penalty == pytest.approx((logit_diffs**2).sum(), rel=1e-4) and penalty > 1


def test_score_is_logistic_function_of_log_counts_and_length():
    insults = ["idiot", "oaf"]
    hashes = Words.split(pa.array(insults)).hashes
    weights = np.array([3.0, 0.5])[np.argsort(hashes)]
    model = ToxicityModel(HashIndex(np.sort(hashes)), np.append(weights, [0.25, -2.0]))
    logit = 3 * np.log2(3) + 0.5 * np.log2(2) + 0.25 * np.log1p(5 / 500) - 2
    scores = model.probabilities(pa.array(["Idiot, oaf and loaf-IDIOT!", None]))
    assert scores == pytest.approx(1 / (1 + np.exp([-logit, 2])))


def test_prediction_threshold_is_inclusive(spark):
    for threshold in jobs.TOXICITY_THRESHOLD, jobs.QUALITY_THRESHOLD:
        rows = [(1, threshold), (2, float(np.nextafter(threshold, 0)))]
        scores_df = spark.createDataFrame(rows, "doc_id bigint, score double")
        assert [
            row.predicted for row in jobs._predictions(scores_df, threshold).collect()
        ] == [1, 0]


def test_identity_swapper_replaces_whole_words_only():
    pairs = list(
        IdentitySwapper(IDENTITY_TERMS).pairs("A Woman spoke. Many mangoes fell.")
    )
    assert {original for original, _ in pairs} == {"A Woman spoke"}
    assert {swapped for _, swapped in pairs} == {
        "A man spoke",
        "A girl spoke",
        "A boy spoke",
    }


def test_words_in_similar_contexts_have_similar_vectors(spark):
    templates = {"cat": "a {} purrs", "dog": "a {} purrs", "tax": "the {} rises"}
    rows = list(
        enumerate(
            template.format(word) for word, template in list(templates.items()) * 200
        )
    )
    vectors = fit_word_vectors(create_documents_df(spark, rows), 4096, 64)
    cat, dog, tax = vectors[
        hash_to_slots(Words.split(pa.array(list(templates))).hashes, 4096)
    ]
    assert cat @ dog > 0.99 and abs(cat @ tax) < 0.6


def test_quality_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = QualityNetwork.fit(inputs[:2000], targets[:2000], hidden_units=16)
    assert ((network.logits(inputs[2000:]) > 0) == targets[2000:]).mean() > 0.95


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_training_sample_respects_max_rows(biased):
    assert labelled_sample(*biased, max_rows=70).count() == 70


@pytest.mark.parametrize(
    "job, label", [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")]
)
def test_held_out_accuracy(spark, data_dir, corpus, job, label):
    corpus.register("scores", job(spark, data_dir).toArrow())
    accuracy_sql = (
        f"SELECT avg((predicted = {label})::INT) FROM scores JOIN labels USING (doc_id)"
    )
    assert corpus.sql(f"{accuracy_sql} WHERE held_out").fetchall()[0][0] > 0.95


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    labels_df = jobs.read_corpus_table(spark, large_data_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, large_data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_handles_edge_cases_and_empty_input(spark, fit, odd_docs, no_docs):
    labels_df = create_labels_df(
        spark, [(1, 0), (4, 1), (4, 1), (5, None), (None, 1), (7, 0), (99, 1)]
    )
    rows = fit(odd_docs, labels_df).score(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert dict(rows)[1] == pytest.approx(dict(rows)[2])
    untrained_model = fit(no_docs, create_labels_df(spark, []))
    assert untrained_model.score(no_docs).collect() == []
    assert all(
        0 < row.score <= 0.5 for row in untrained_model.score(odd_docs).collect()
    )
