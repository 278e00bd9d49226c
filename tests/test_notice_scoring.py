"""Test scoring of synthetic notices, however much of the vocabulary is broadcast."""

import random

import pytest

from lossbook.models.notice_types import TYPE_PRIORS, WORD_EVIDENCE, fit, score
from lossbook.sources.scratch import materialize
from tests.costs import recorded_stages
from tests.support import make_df, collect_sorted, settings

NOTICES_SCHEMA = "event_id bigint, known_type string, description string"


def generate_notices(count, kinds, length):
    rng = random.Random(0)
    words = [f"W{n}" for n in range(300)]
    return [
        (n, f"K{n % kinds}", " ".join(rng.sample(words, length))) for n in range(count)
    ]


@pytest.mark.parametrize("threshold", [-1, 20_000, 2**23])
def test_predictions_match_reference_implementation(spark, warehouse, threshold):
    rows = generate_notices(200, kinds=19, length=4)
    fit(warehouse, make_df(spark, rows[:150], NOTICES_SCHEMA))
    word_weights = dict(warehouse.read(WORD_EVIDENCE).collect())
    class_priors = warehouse.read(TYPE_PRIORS).collect()

    def predict_type(description):
        matched_weights = [
            word_weights[word]
            for word in [*description.split(), "."]
            if word in word_weights
        ]
        return max(
            (
                round(
                    prior
                    + sum(
                        base_weight + weights.get(label, 0)
                        for weights in matched_weights
                    ),
                    6,
                ),
                label,
            )
            for label, prior, base_weight in class_priors
        )[1]

    rows += [(200, None, ""), (201, None, "UNSEEN")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        predicted = collect_sorted(
            score(warehouse, make_df(spark, rows, NOTICES_SCHEMA))
        )
    assert predicted == [
        (event_id, predict_type(description)) for event_id, _, description in rows
    ]


def test_shuffle_size_does_not_scale_with_notice_length(spark, warehouse):
    fit(
        warehouse,
        make_df(spark, generate_notices(1_000, kinds=7, length=30), NOTICES_SCHEMA),
    )

    def measure_shuffle_bytes(length):
        notices_df = materialize(
            make_df(spark, generate_notices(1_000, 7, length), NOTICES_SCHEMA)
        )
        with recorded_stages(spark) as stages:
            assert len(collect_sorted(score(warehouse, notices_df))) == 1_000
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert measure_shuffle_bytes(60) < 1.5 * measure_shuffle_bytes(6)
