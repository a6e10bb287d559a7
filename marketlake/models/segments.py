"""Segment customers with k-means clustering on recency, frequency and monetary (RFM) metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from marketlake.functions.money import decimals_as_doubles

RFM_COLUMNS = ("recency_days", "order_count", "spend")


def segment(rfm: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add a ``segment`` column to the customers' RFM metrics, numbered from 0 in ascending order of spend.

    The metrics are log-transformed and standardised so that a few high-spend outliers don't form their own cluster.
    The input is scanned several times and should be materialized.
    """
    rfm = decimals_as_doubles(rfm)
    log_metrics = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    count, means, stddevs = rfm.agg(
        F.count("*"),
        array(*map(avg, log_metrics)),
        array(*map(stddev_pop, log_metrics)),
    ).first()
    if not count:
        return rfm.withColumn("segment", lit(0))

    z_scores = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_metrics, means, stddevs)
    ]
    with_features = rfm.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(with_features)

    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(with_features).select(
        *rfm.columns, segment_ids[col("prediction")].alias("segment")
    )
