"""Cluster customer locations into delivery zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.frames import create_local_dataframe
from ordermill.models.dimensions import AXES
from ordermill.operators.kmeans import fit_centres, nearest_centre
from ordermill.sources.scratch import materialize

ZONE_COUNT = 8

# A zone has converged once its centroid is within this many degrees of the mean customer location.
CONVERGENCE_TOLERANCE_DEGREES = 0.02


def delivery_zones(
    geography: DataFrame, customers: DataFrame, zone_count: int = ZONE_COUNT
) -> DataFrame:
    """Cluster zip code prefixes that have accounts, using k-means weighted by account count.

    Centroids are initialized from the prefixes with the most accounts, so results are deterministic.
    """
    account_counts = customers.groupBy("zip_code_prefix").agg(
        F.count("*").alias("account_count")
    )
    coordinates = geography.select("zip_code_prefix", *AXES).dropna()
    prefixes = materialize(
        coordinates.join(account_counts, "zip_code_prefix"), "prefixes"
    )

    ranked_prefixes = prefixes.orderBy(
        F.desc("account_count"), "zip_code_prefix"
    ).select(*AXES)
    centroids = [tuple(row) for row in ranked_prefixes.take(zone_count)]
    zone_id = F.lit(None).cast("int")
    if centroids:
        centroids = fit_centres(
            prefixes, AXES, "account_count", centroids, CONVERGENCE_TOLERANCE_DEGREES
        )
        zone_id = nearest_centre(AXES, centroids)["number"]

    zones = create_local_dataframe(
        prefixes.sparkSession,
        [(i, *centroid) for i, centroid in enumerate(centroids)],
        "zone_id int, zone_latitude double, zone_longitude double",
    )
    assignments = prefixes.withColumn("zone_id", zone_id).join(
        F.broadcast(zones), "zone_id"
    )
    return assignments.select(*prefixes.columns, *zones.columns)
