"""Tests for the language, toxicity and quality models and their sampling, using synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import language, quality, toxicity, word_vectors
from matinee.llm.kernels.learning import fit_temperature, softmax
from matinee.llm.kernels.recurrent import PADDING, ByteNetwork, init_network
from matinee.llm.sampling import Sample, SampleBounds, draw_stratified_sample
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text

# Placeholder insults for the toxicity tests.
INSULTS = ["snollygoster", "fopdoodle", "gobermouch"]
BLANK_TEXTS = {1: None, 2: "", 3: " \n"}


def make_sample(examples):
    texts, labels = zip(*examples)
    return Sample(pa.array(texts), np.array(labels), np.ones(len(labels)))


def predict_texts(model, *texts):
    return model.predict(pa.array(texts, pa.string())).to_pylist()


def assert_gradients(weights, gradients, loss_fn):
    """Check each weight array's gradient against central differences in a random direction."""
    for weight, gradient in zip(weights, gradients, strict=True):
        step = np.random.default_rng(0).normal(0, 1e-7, weight.shape)
        weight += step
        loss_plus = loss_fn()
        weight -= 2 * step
        assert (loss_plus - loss_fn()) / 2 == pytest.approx(
            np.vdot(gradient, step), rel=1e-4, abs=0
        )
        weight += step


def test_backpropagation_through_time_matches_numerical_gradients():
    rng = np.random.default_rng(1)
    network = ByteNetwork(*(weight.astype(float) for weight in init_network(3, 4, rng)))
    windows = rng.integers(97, 102, (5, 9), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])
    windows[2, 4:] = PADDING

    def compute_loss():
        label_probs = network.probabilities(windows)[labels, :, np.arange(5)]
        return -np.log(label_probs[windows != PADDING]).mean()

    assert_gradients(network, network.gradients(windows, labels), compute_loss)


@pytest.fixture(scope="module")
def language_model():
    """Fit a model on two synthetic languages that differ only in letter order."""
    examples = [
        row for n in range(40) for row in (("abc " * n, "up"), ("cba " * n, "down"))
    ]
    return language.fit_language_model(make_sample(examples), steps=60)


def test_language_scores_are_pooled_over_all_bytes(language_model):
    monolingual, mixed = predict_texts(
        language_model, "abc abc", "abc " * 3000 + "cba " * 7000
    )
    assert monolingual["language"] == "up" and monolingual["score"] > 0.8
    assert mixed == {"language": "down", "score": pytest.approx(0.7, abs=0.02)}


def test_language_is_undetermined_for_text_without_letters(spark, language_model):
    result_df = language.identify_languages(
        create_documents_df(spark, BLANK_TEXTS | {4: "12 ?"}), language_model
    )
    assert set(collect_by_id(result_df).values()) == {("und", 0.0)}


@pytest.fixture(scope="module")
def toxicity_model():
    rng = random.Random(2)
    examples = [
        (f"{generate_text(n, 40)} {n % 2 * rng.choice(INSULTS)}", n % 2)
        for n in range(300)
    ]
    return toxicity.fit_toxicity_model(make_sample(examples))


def test_toxicity_model_generalises_to_unseen_misspellings(toxicity_model):
    endings = [
        "harmless words",
        "Gobermouch!",
        "snollyg0ster fopdoodel",
        "gobbermouch snolygoster",
    ]
    clean_score, *toxic_scores = predict_texts(
        toxicity_model, *(f"{generate_text('new', 40)} {end}" for end in endings)
    )
    assert clean_score < 0.1 and min(toxic_scores) >= toxicity.THRESHOLD


def test_toxicity_scores_long_texts_without_truncation_or_cross_row_leakage(
    toxicity_model,
):
    long_text = f"{generate_text(1, 100_000)} {' '.join(INSULTS * 1500)}"
    [single_score], batch_scores = (
        predict_texts(toxicity_model, *t) for t in (["calm"], [long_text, "calm"])
    )
    assert batch_scores == [pytest.approx(1, abs=0.1), single_score]


def test_texts_without_words_are_not_toxic(spark, toxicity_model):
    docs_df = create_documents_df(spark, BLANK_TEXTS | {4: " ".join(INSULTS)})
    assert [
        collect_by_id(toxicity.score_toxicity(docs_df, toxicity_model))[n]
        for n in BLANK_TEXTS
    ] == [(0,)] * 3
    assert (
        collect_by_id(toxicity.drop_toxic(docs_df, toxicity_model)).keys()
        == BLANK_TEXTS.keys()
    )


def test_single_class_toxicity_model_predicts_neutral_score():
    assert predict_texts(
        toxicity.fit_toxicity_model(make_sample([("word", 1)])), "word"
    ) == [0.5]


def test_quality_network_matches_numerical_gradients(monkeypatch):
    monkeypatch.setattr(quality, "_DECAY", 0)
    rng = np.random.default_rng(3)
    network = quality.Network(
        *(rng.normal(size=shape) for shape in [(4, 6), 6, (6, 2), 2])
    )
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)

    def compute_loss():
        return -np.log(
            softmax(network.forward(features)[1])[np.arange(9), labels]
        ).mean()

    assert_gradients(network, network.gradients(features, labels), compute_loss)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(20_000) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(20_000)) == pytest.approx(
        3, rel=0.1
    )


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    sentences = ["the cat eats fish", "the dog eats fish", "stocks of iron fell", None]
    docs_df = create_documents_df(spark, dict(enumerate(sentences * 5)))
    vectors, repartitioned_vectors = (
        word_vectors.learn_word_vectors(docs_df.repartition(n)) for n in (1, 3)
    )
    cat, dog, iron = vectors[
        word_vectors.hash_words_to_slots(pa.array(["cat dog iron"]))[0]
    ]
    assert cat @ dog > 0.6 > cat @ iron
    assert (vectors == repartitioned_vectors).all()


def test_pooling_is_independent_of_block_size(monkeypatch):
    contexts = np.zeros((word_vectors.WORD_SLOTS, word_vectors.DIMENSIONS))
    vectors = word_vectors.contexts_to_vectors(contexts)
    texts = pa.array([generate_text(1, 100), None, "one"])
    expected = word_vectors.pool_word_vectors(vectors, texts)
    monkeypatch.setattr(word_vectors, "_POOLED_AT_ONCE", 7)
    assert word_vectors.pool_word_vectors(vectors, texts) == pytest.approx(
        expected, abs=1e-5
    )


def test_quality_model_generalises_and_scores_blank_texts_zero(spark):
    def make_text(n):
        junk_texts = [
            generate_text(n, 60).replace(" ", " | "),
            f"{generate_text(n, 1)} " * 60,
        ]
        return generate_text(n, 60) if n % 2 else junk_texts[n // 2 % 2]

    docs_df = create_documents_df(
        spark, {n: make_text(n) for n in range(10, 400)} | BLANK_TEXTS
    )
    labels_df = spark.range(10, 300).selectExpr("id AS doc_id", "id % 2 AS quality")
    scores = collect_by_id(
        quality.score_quality(docs_df, quality.train_quality_model(docs_df, labels_df))
    )
    assert [round(scores[n][0]) for n in range(300, 400)] == [0, 1] * 50
    assert [scores[n] for n in BLANK_TEXTS] == [(0,)] * 3


def test_stratified_sample_is_bounded_balanced_and_deduplicated(spark):
    texts = {n: generate_text("copy" if n % 3 == 0 else n, 10) for n in range(3000)}
    labels_df = spark.range(3000).selectExpr(
        "id AS doc_id", "INT(id % 10 = 0) AS label"
    )
    sample = draw_stratified_sample(
        create_documents_df(spark, texts), labels_df, SampleBounds(documents=200)
    )
    assert 100 < len(sample.texts) <= 200 and 0.35 < sample.labels.mean() < 0.65
    assert sample.texts.to_pylist().count(texts[0]) == 2
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([2700, 300])

    small_sample = draw_stratified_sample(
        create_documents_df(spark, texts).repartition(5),
        labels_df,
        SampleBounds(200, 1000),
    )
    assert 500 < sum(map(len, small_sample.texts.to_pylist())) <= 1000
    assert small_sample.texts[:5] == sample.texts[:5]
