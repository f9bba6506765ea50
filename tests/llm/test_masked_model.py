"""Pseudo-likelihood: proper probabilities, and order matters on held-out texts."""

import random

import numpy as np
import pytest

from feedbackforge.llm import masked_model


def sentence(rng):
    """Made-up grammar: article, adjective, noun, verb, article, noun."""
    nouns, verbs = ["cat", "dog", "man", "ship", "tree"], ["sees", "finds", "likes"]
    return f"the {rng.choice(['old', 'big', 'red'])} {rng.choice(nouns)} {rng.choice(verbs)} a {rng.choice(nouns)} ."


@pytest.fixture(scope="module")
def trained(spark):
    from feedbackforge.session import ship_package

    ship_package(spark)
    rng = random.Random(4)
    documents = spark.createDataFrame([(n, " ".join(sentence(rng) for _ in range(60))) for n in range(400)], "doc_id long, text string")
    blocks = masked_model.word_blocks(documents)
    classes = masked_model.count_words(blocks)
    return classes, masked_model.train(masked_model.classify(blocks, classes), len(classes))


def test_text_scores_above_its_shuffled_words(spark, trained):
    rng = random.Random(99)
    rows = []
    for n in range(20):
        text = " ".join(sentence(rng) for _ in range(8))
        words = text.split()
        rng.shuffle(words)
        rows += [(n, text, "key"), (n + 100, " ".join(words), "key")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    classified = masked_model.classify(masked_model.word_blocks(documents), trained[0])
    found = masked_model.score_documents(documents, classified, trained[1]).collect()
    scores = {x.document.doc_id: x.mean_log_likelihood for x in found}
    assert all(scores[n] > scores[n + 100] + 0.5 for n in range(20))


def test_probabilities_sum_to_one(trained):
    classes, network = trained
    around = np.random.default_rng(0).integers(0, len(classes) + 1, size=(4, 5))
    total = sum(np.exp(network.log_probabilities(around, np.full(5, kind))) for kind in range(len(classes)))
    assert total == pytest.approx(np.ones(5), abs=1e-4)
    counts = classes.counts.toPandas()
    kinds, shares = classes.of(counts["word"].to_numpy().view(np.uint64), counts["times"].to_numpy())
    for kind in np.unique(kinds):
        assert np.exp(shares[kinds == kind]).sum() == pytest.approx(1)


def test_rare_words_of_a_large_vocabulary_keep_their_counts(spark):
    """Made-up words: 21,000 that occur five times, and two rarer ones between the same neighbours."""
    common = " ".join(f"w{n}" for n in range(21_000))
    rows = [(n, common) for n in range(5)] + [(10, "w1 w2 seldom w3 w4"), (11, "w1 w2 once w3 w4"), (12, "seldom seldom seldom")]
    found = masked_model.score_by_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    scores = {x.document.doc_id: x.log_likelihood for x in found}
    assert scores[10] - scores[11] == pytest.approx(np.log(4), abs=1e-3)


def test_classes_follow_the_vocabulary():
    """Every class has its own probability, also where the last group is not full."""
    network = masked_model.Network(150)
    around = np.random.default_rng(1).integers(0, 151, size=(4, 300))
    kinds = np.arange(300) % 150
    before = network.log_probabilities(around, kinds).mean()
    for _ in range(50):
        network.learn(around, kinds)
    assert network.log_probabilities(around, kinds).mean() > before + 1
    total = sum(np.exp(network.log_probabilities(around, np.full(300, kind))) for kind in range(150))
    assert total == pytest.approx(np.ones(300), abs=1e-4)


def test_class_numbers_fit_their_type(spark, monkeypatch):
    """Whatever type holds the class numbers, scores are the same."""
    assert [np.iinfo(masked_model.class_type(n)).max >= n - 1 for n in (1, 64, 256, 257, 65_536, 65_537, 1 << 20)] == [True] * 7
    documents = spark.createDataFrame([(n, f"word{n} and word{n % 3} or not") for n in range(30)], "doc_id long, text string")
    narrow = {x.document.doc_id: x.log_likelihood for x in masked_model.score_by_neighbours(documents).collect()}
    monkeypatch.setattr(masked_model, "class_type", lambda classes: np.dtype(np.uint32))
    wide = {x.document.doc_id: x.log_likelihood for x in masked_model.score_by_neighbours(documents).collect()}
    assert wide == pytest.approx(narrow, abs=1e-3)


def test_odd_rows(document_table, document_rows):
    found = masked_model.score_by_neighbours(document_table).collect()
    assert len(found) == len(document_rows)
    for x in found:
        if x.document.text is None or not x.document.text.split():
            assert (x.n_words, x.log_likelihood, x.mean_log_likelihood) == (0, 0.0, None)
        else:
            assert x.log_likelihood < 0
    assert masked_model.score_by_neighbours(document_table.limit(0)).count() == 0
    assert masked_model.score_by_neighbours(document_table.where("text is null")).count() == 1


def test_weights_are_averaged_by_the_words_that_tasks_saw(spark):
    parts = [(piece, task % 3, np.array([task, piece, 1], dtype=np.float32).tobytes(), 10 * task + 1) for piece in range(2) for task in range(7)]
    found = masked_model._average(spark.createDataFrame(parts, "piece int, tasks int, value binary, words long")).collect()
    words = np.array([10 * task + 1 for task in range(7)])
    assert sorted(x.piece for x in found) == [0, 1]
    for x in found:
        assert x.words == words.sum()
        assert np.frombuffer(x.value, dtype=np.float32) == pytest.approx([np.average(range(7), weights=words), x.piece, 1])
