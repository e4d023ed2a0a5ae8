"""End-to-end fit on a separate dataset, checked against independently computed reference values."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from farpoint import (
    Features,
    find_anomalies,
    fit_encoding,
    model_from_centers,
    refine_model,
    score_models,
)
from farpoint.operators.lloyd import Convergence
from farpoint.sources.tables import read_table
from tests.data import get_test_data_dir


def events_as_connections(spark, scale):
    """Derive synthetic connection records from the events table."""
    event_id = F.col("event_id")
    user_bucket = F.col("user_id") % 6
    amount = F.col("value")
    label = F.when(amount > 250, "burst.").when(event_id % 50 == 0, "probe.")
    return read_table(spark, get_test_data_dir(scale), "events").select(
        event_id.alias("id"),
        amount.alias("amount"),
        F.regexp_extract("props", "[0-9]+", 0).cast("int").alias("hits"),
        F.hour("ts").alias("hour"),
        F.lit(0).alias("zero"),
        F.when(user_bucket < 3, "tcp")
        .when(user_bucket < 5, "udp")
        .otherwise("icmp")
        .alias("protocol_type"),
        F.col("event_type").alias("service"),
        F.when(event_id % 50 == 0, "REJ")
        .when(event_id % 7 == 0, "S0")
        .otherwise("SF")
        .alias("flag"),
        label.when(F.col("event_type") == "error", "fault.")
        .otherwise("normal.")
        .alias("label"),
    )


@pytest.mark.parametrize(
    ("scale", "sizes", "figures"),
    [
        (
            "sf0.001",
            [23, 71, 90, 91, 163, 137, 286, 139],
            (5.677207, 0.181014, 9.301552),
        ),
        (
            "sf0.01",
            [326, 564, 1129, 1120, 1688, 2871, 1177, 1125],
            (5.436381, 0.124678, 17.932086),
        ),
    ],
)
def test_fit_from_fixed_centers_matches_reference_values(spark, scale, sizes, figures):
    records = events_as_connections(spark, scale)
    encoding = fit_encoding(
        records, Features.from_schema(records.schema, exclude=["id", "label"])
    )
    initial_model = model_from_centers(
        records.filter("id < 8").withColumnRenamed("id", "cluster"), encoding
    )
    fit = refine_model(
        records, initial_model, Convergence(max_iterations=3, tolerance=0)
    )
    (score,) = score_models(records, [fit.model])
    anomalies, detector = find_anomalies(records, fit.model)

    assert fit.totals.sizes.tolist() == sizes
    assert (score.mean_cost, score.mean_entropy, detector.threshold) == approx(
        figures, abs=1e-6
    )
    assert anomalies.count() == 100
