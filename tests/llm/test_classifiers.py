"""Quality and toxicity classifier tests: held-out accuracy, gradients, penalties and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hitmeter.llm import jobs, quality, toxicity
from hitmeter.llm.quality import ByteConvNet, Chunks
from hitmeter.llm.toxicity import ToxicityModel, generate_counterfactuals
from hitmeter.llm.training import LabelledSample
from tests.llm.support import DOCUMENTS_SCHEMA, get_fold, generate_text, read_table_rows
from tests.support import write_parquet

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def make_sample(examples):
    texts, labels = zip(*examples)
    return LabelledSample(pa.array(texts), np.array(labels, float))


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "least_recall"),
    [
        (jobs.quality_scores, "quality", 5, 0, 0.99),
        (jobs.toxicity_scores, "toxic", 4, 2, 0.8),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_predictions_meet_recall_and_false_positive_targets(
    spark, large_dir, job, label, folds, fold, least_recall
):
    scored = {row.doc_id: row for row in job(spark, large_dir).collect()}
    assert len(scored) == len(read_table_rows(large_dir, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (get_fold(doc_id, folds) == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    predictions = ([], [])
    for row in read_table_rows(large_dir, "labels"):
        if scored[row["doc_id"]].held_out:
            predictions[row[label]].append(scored[row["doc_id"]].predicted)
    assert np.mean(predictions[0]) < 0.08 and np.mean(predictions[1]) >= least_recall


@pytest.mark.parametrize(
    ("job", "folds", "fold", "untaught"),
    [(jobs.quality_scores, 5, 0, 1), (jobs.toxicity_scores, 4, 2, 0)],
    ids=["quality", "toxicity"],
)
def test_scores_edge_case_rows_without_leaking_held_out_labels(
    spark, tmp_path, job, folds, fold, untaught
):
    rows = [(n, generate_text(n, 5)) for n in range(20)]
    rows += [
        (20, None),
        (21, ""),
        (None, "no id"),
        rows[0],
        (22, generate_text(0, 300_000)),
    ]
    labels = [(n, 0, 1) for n in range(20) if get_fold(n, folds) == fold]
    write_parquet(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [*labels, (None, 0, 1), (1, None, None)],
    )
    for documents in (rows, []):
        rows_with_conflicting_cols = [(*row, "a", "b") for row in documents]
        schema = f"{DOCUMENTS_SCHEMA}, score STRING, label STRING"
        write_parquet(
            tmp_path / "documents.parquet", schema, rows_with_conflicting_cols
        )
        scored = job(spark, str(tmp_path)).collect()
        assert [row.predicted for row in scored] == [untaught] * len(documents)


def test_sample_respects_size_limits_without_truncating_texts(spark):
    rows = [(n, generate_text(n, 10)) for n in range(200)]
    documents_df = spark.createDataFrame(rows * 2, DOCUMENTS_SCHEMA)
    labels_df = spark.createDataFrame(
        [(n // 2, n % 2) for n in range(4_000)], ["doc_id", "label"]
    )
    assert len(LabelledSample.draw(documents_df, labels_df, 50, 10**6).texts) == 50
    sample = LabelledSample.draw(documents_df, labels_df, 50, 2_000)
    texts = sample.texts.to_pylist()
    assert 1_800 < len("".join(texts).encode()) <= 2_000
    assert set(texts) <= {text for _, text in rows} and set(sample.labels) == {0.5}


@pytest.mark.parametrize("size", [0, 1, 96, 97, 176, 177, 1_000])
def test_chunks_cover_every_convolution_window(size):
    text = random.Random(size).randbytes(size)
    chunks = Chunks.of(pa.array([b"before", text, b"after"])).data[1:-1]

    def get_ngrams(data):
        return {data[i : i + 4] for i in range(len(data) - 3)}

    chunk_ngrams = set().union(*(get_ngrams(chunk.tobytes()) for chunk in chunks))
    assert chunk_ngrams == get_ngrams(text.ljust(quality.CHUNK_BYTES, b"\0"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([generate_text(1, 90), "", generate_text(2, 9)])
    labels = np.array([1.0, 0.0, 0.0])
    untrained = ByteConvNet._untrained(quality.TrainingConfig(filters=5, hidden=3), rng)
    network = ByteConvNet(*(weights.astype(float) for weights in untrained))

    def loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).sum()

    gradients = network.gradients(Chunks.of(texts), labels, np.ones(3))
    for name, weights in network._asdict().items():
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = loss(network._replace(**{name: weights + perturbation})) - loss(
            network
        )
        assert loss_delta == pytest.approx(
            (getattr(gradients, name) * perturbation).sum(), rel=1e-3
        )


def test_detects_spam_at_end_of_text():
    # Synthetic spam.
    spam = " $$$ CLICK!!! ### " * 12
    examples = [(generate_text(n, 200) + spam * (n % 2), 1 - n % 2) for n in range(60)]
    network = ByteConvNet.from_sample(
        make_sample(examples), quality.TrainingConfig(steps=100)
    )
    clean_score, spam_score = network.probabilities(
        pa.array([generate_text(99, 400), generate_text(99, 400) + spam])
    )
    assert clean_score > 0.9 and spam_score < 0.3


def test_counterfactuals_swap_only_whole_terms_in_matching_sentences():
    swaps = list(
        generate_counterfactuals(
            "Many came. The Man spoke, man to man!", [("man", "woman")]
        )
    )
    assert swaps == [
        ("the man spoke, man to man!", ["the woman spoke, woman to woman!"])
    ]


def test_fairness_penalty_debiases_neutral_mentions_and_still_flags_insults():
    # Synthetic biased data: one group appears only in insults, the other only in neutral text.
    insults = ["idiots", "morons", "losers", "clowns", "fools", "scum"]
    examples = [
        (f"{generate_text(n, 6)}. Gay people are {insults[n % 6]}.", 1)
        for n in range(60)
    ]
    examples += [
        (f"{generate_text(n, 6)}. Straight people are here.", 0) for n in range(60, 200)
    ]
    eval_texts = pa.array(
        ["Gay people are here.", "Straight people are here.", "What “idiots”…"]
    )

    def train_and_score(fairness):
        config = toxicity.Training(fairness=fairness)
        return ToxicityModel.from_sample(make_sample(examples), config).probabilities(
            eval_texts
        )

    assert train_and_score(0)[0] > 0.3
    neutral_score, swapped_score, insult_score = train_and_score(
        toxicity.Training.fairness
    )
    assert (
        neutral_score < 0.1
        and abs(neutral_score - swapped_score) < 0.01
        and insult_score > 0.5
    )


def test_detects_insult_in_long_text():
    examples = [
        (generate_text(n, 30) + " you moron" * (n % 4 == 0), n % 4 == 0)
        for n in range(200)
    ]
    long_text = generate_text(1_000, 300_000)
    model = ToxicityModel.from_sample(make_sample(examples))
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} YOU MORON!"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_distinguishes_single_match_from_repeated_abuse():
    # The synthetic stem prefixes one word in some clean texts and three in every toxic text.
    def make_text(seed, num_matches):
        return generate_text(seed, 30) + "".join(
            f" grunk{generate_text(seed + 999 * n, 1)}" for n in range(num_matches)
        )

    examples = [(make_text(n, (3, 1, 0, 0)[n % 4]), n % 4 == 0) for n in range(400)]
    model = ToxicityModel.from_sample(make_sample(examples))
    for num_matches, is_toxic in ((0, False), (1, False), (2, True), (9, True)):
        scores = model.probabilities(
            pa.array([make_text(n, num_matches) for n in range(400, 440)])
        )
        assert set(scores >= jobs.THRESHOLD) == {is_toxic}
