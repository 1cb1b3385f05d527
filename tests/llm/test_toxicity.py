"""Tests for the toxicity classifier. The toxic terms are made-up nonsense words."""

import zlib
from random import Random

import pyarrow.parquet as pq
import pytest

from matchlake.llm import queries
from matchlake.llm.toxicity import ToxicityModel
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    inject_toxic_words,
    sort_rows,
    random_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [random_text(rng, rng.randint(20, 200)) for _ in range(400)]
    rows = [
        (doc_id, inject_toxic_words(rng, text) if doc_id % 7 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(400)]
    # If held-out labels leaked into training, the model would classify this word as toxic.
    held_out_ids = [doc_id for doc_id in range(1000, 1400) if held_out(doc_id)]
    rows += [(doc_id, "quixotry " * 5) for doc_id in held_out_ids]
    labels += [
        *((doc_id, 1) for doc_id in held_out_ids),
        (None, 1),
        (1, None),
        (2, 7),
        (7, 1),
        (9001, 0),
        (55_555, 1),
    ]
    return queries.train_toxicity_model(
        documents(spark, [*rows, *EDGE_CASE_ROWS]),
        documents(spark, labels, LABEL_SCHEMA),
    )


def test_drops_unseen_toxic_variants_and_keeps_clean_documents(spark, model):
    rng = Random(2)
    long_text = random_text(rng, 60_000)
    clean = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, "quixotry " * 5),
        *((10 + n, random_text(rng, 5 * n)) for n in range(60)),
    ]
    toxic = [(3, f"{random_text(rng, 50)} GRONXISH, snarfzy gronxes!")]
    toxic += [(4, f"{long_text} {inject_toxic_words(rng, random_text(rng, 4000))}")]
    docs = documents(spark, [*clean, *toxic])
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(clean)
    assert model.drop_toxic(docs.limit(0)).collect() == []


def test_score_is_independent_of_other_rows_in_the_batch(spark, model):
    texts = [None, "gronx", "", "gro", "nx", "gronx", "snarfz snarfz", "gro"]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    scores = [
        score
        for _, score in collect_sorted_rows(docs.select("doc_id", model.score(spark)))
    ]
    assert (scores[0], scores[1], scores[3]) == (scores[2], scores[5], scores[7])
    assert 0 < scores[0] < scores[1] <= 1


def test_save_and_load_preserve_exact_model_parameters(spark, model, tmp_path):
    for name, saved in {
        "fitted": model,
        "blank": ToxicityModel(0 * model.weights, -0.7),
    }.items():
        saved.save(spark, str(tmp_path / name))
        loaded = ToxicityModel.load(spark, str(tmp_path / name))
        assert (
            loaded.intercept == saved.intercept
            and (loaded.weights == saved.weights).all()
        )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1)], [(1, 1), (2, 0)]],
    ids=["no labels", "one class", "no evidence"],
)
def test_model_trained_on_degenerate_data_drops_no_documents(spark, labels):
    docs = documents(spark, [(1, None), (2, "")])
    assert (
        ToxicityModel.fit(docs, documents(spark, labels, LABEL_SCHEMA))
        .drop_toxic(docs)
        .count()
        == 2
    )


def test_held_out_f1_score_on_sample_data(spark, sample_folder):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, sample_folder).collect()
    }
    assert (
        len(scored) == pq.read_metadata(f"{sample_folder}/documents.parquet").num_rows
    )
    assert all(
        (row.held_out, row.predicted) == (held_out(row.doc_id), row.score >= 0.5)
        for row in scored.values()
    )
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    pairs = [
        (label["toxic"], scored[label["doc_id"]].predicted)
        for label in labels
        if held_out(label["doc_id"])
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((1, 0)) + pairs.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.8
