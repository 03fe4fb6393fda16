import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from spillgate.llm import queries
from spillgate.llm.byte_network import (
    FILTER_WIDTH,
    PADDING,
    ByteNetwork,
    split_into_chunks,
)
from spillgate.llm.quality import fit_quality, filter_by_quality_score, quality_score
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_tuples


def junk(rng, count):
    """Generate deliberately corrupted synthetic text."""
    return prose(rng, count).replace(" ", "#%! ")


def score_texts(network, texts):
    return network.probabilities(split_into_chunks(pa.array(texts, pa.string())))


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(10)
    docs_df = make_documents_df(
        spark, [(n, (junk, prose)[n % 2](rng, 80)) for n in range(60)]
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(60)], "doc_id long, quality int"
    )
    return fit_quality(docs_df, labels_df, docs_per_label=20, steps=150)


def test_held_out_recall_is_high_for_both_labels(spark, medium_data):
    held_out_df = queries.quality_scores(spark, medium_data).filter("held_out")
    grouped_by_label = held_out_df.join(
        queries.read(spark, medium_data, "labels"), "doc_id"
    ).groupBy("quality")
    recall = dict(
        grouped_by_label.agg(
            avg((col("predicted") == col("quality")).cast("int"))
        ).collect()
    )
    assert recall[0] >= 0.9 and recall[1] >= 0.98


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    model = ByteNetwork(
        rng.normal(0, 0.1, (FILTER_WIDTH, PADDING + 1, 3)),
        np.array([0.5, -1, 1]),
        np.zeros(1),
    )
    chunks = split_into_chunks(pa.array([prose(random.Random(11), 150), "short"]))
    labels = np.array([1, 0])
    for params, gradient in zip(
        [model.filters, model.weights, model.bias], model.gradients(chunks, labels)
    ):
        loss_before = -np.log(np.abs(1 - labels - model.probabilities(chunks))).mean()
        params += (step := rng.normal(0, 1e-8, params.shape))
        loss_after = -np.log(np.abs(1 - labels - model.probabilities(chunks))).mean()
        assert loss_after - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 480, 481, 5000])
def test_chunks_include_last_byte_and_weights_sum_to_one(size):
    chunks = split_into_chunks(pa.array([("a" * size + "z")[1:]]))
    assert chunks.shares.sum() == pytest.approx(1)
    assert (chunks.symbols == ord("z")).any() == (size > 0)


def test_score_covers_full_text_and_is_independent_of_batch(network):
    rng = random.Random(12)
    clean_text = prose(rng, 20_000)
    texts = [clean_text, f"{clean_text} {junk(rng, 60_000)}", *EDGE_CASE_TEXTS]
    batch_scores = score_texts(network, texts)
    assert (
        batch_scores[0] > 0.9
        and batch_scores[1] < 0.5
        and batch_scores[2] == batch_scores[3]
    )
    assert batch_scores.tolist() == [score_texts(network, [text])[0] for text in texts]
    assert ((batch_scores >= 0) & (batch_scores <= 1)).all()


def test_filter_keeps_high_quality_rows_unchanged(spark, network):
    rng = random.Random(13)
    clean_text = prose(rng, 50)
    docs_df = make_documents_df(
        spark,
        [(1, clean_text), (1, clean_text), (None, clean_text), (2, junk(rng, 50))],
    )
    assert collect_tuples(filter_by_quality_score(docs_df, network)) == collect_tuples(
        docs_df.filter(col("text") == clean_text)
    )


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None), (3, "c"), (4, "d")])
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 0), (3, 1), (4, None), (5, 0)], "doc_id long, quality int"
    )
    assert (
        collect_tuples(
            docs_df, quality_score(fit_quality(docs_df, labels_df), col("text"))
        )
        == [pytest.approx((0.75,))] * 4
    )
