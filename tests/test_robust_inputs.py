"""Inputs that are stored or written in unusual but valid ways."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import histogram
from riskloom.operators.labeling import fit_proxy_label, stable_kmeans
from riskloom.sources.tables import RequestField

FIELDS = [RequestField("Recency", 1, "double", True, None), RequestField("Frequency", 2, "bigint", False, 0.0)]

# Request bodies made up for this test.
BODIES = [
    ('{"Recency": 1}', True), (' {"Recency": 1}\n', True), ('{\n  "Recency": 1,\n  "Frequency": 2\n}\n', True),
    ('{"Recency": 1}{"Recency": 2}', False), ('{"Recency": 1}}', False), ('{"Recency": 1} junk }', False), ('{"Recency": 1', False),
    ('[1]', False), ('5', False), ('', False), (' \n', False), (None, False), ('{"Recency": "1e400"}', False), ('{"Recency": "2.5"}', True),
    ('{"Recency": 1, "Frequency": 2.5}', False), ('{"Frequency": 1}', False),
    ('{"Recency": 1},"x":1', False), ('{},"b":{"Recency": 1}', False), ('{"Recency": 1}, {"Recency": 1}', False), ('{"Recency": 1, "note": "a, b] }"}', True),
]


@pytest.mark.parametrize("least", [3.25, 52.0, 92.0, 113.0])
def test_log_histogram_counts_the_minimum(spark, least):
    rows = spark.createDataFrame([(least,), (least * 7,), (least * 300,)], "x double")
    assert histogram.log_histogram(rows, "x").agg(F.sum("n")).first()[0] == 3


def test_clusters_do_not_depend_on_partitions(spark):
    points = spark.range(400).select((F.rand(3) * 5).alias("a"), (F.randn(4) + F.col("id") % 3 * 4).alias("b")).checkpoint()
    found = {tuple(map(tuple, stable_kmeans(points.repartition(n), ["a", "b"]).centroids)) for n in (1, 4, 7, 13)}
    assert len(found) == 1


def test_labels_without_customers(spark):
    fit = fit_proxy_label(spark.createDataFrame([], "CustomerId string, Recency bigint, Frequency bigint, Monetary double"))
    assert fit.clustered.count() == fit.profile.count() == 0 and fit.model.riskiest == 0


def test_fewer_points_than_clusters(spark):
    points = spark.createDataFrame([(0.0,), (0.0,), (5.0,)], "a double")
    assert sorted(stable_kmeans(points, ["a"]).sizes) == [0, 1, 2]
