"""City name normalization for the geography dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.components import linked_groups
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize


def group_city_spellings(geolocation: DataFrame) -> DataFrame:
    """Cluster city spellings by shared state and zip prefix; the most frequent is canonical."""
    prefix_spellings = materialize(
        geolocation.dropna(subset=["zip_code_prefix", "state", "city"])
        .groupBy("zip_code_prefix", "state", "city")
        .count(),
        "spellings",
    ).withColumn("spelling", F.struct("state", "city"))

    counts = prefix_spellings.groupBy("spelling").agg(
        F.sum("count").alias("point_count")
    )
    members = linked_groups(
        prefix_spellings, "spelling", ["state", "zip_code_prefix"]
    ).join(counts, "spelling")
    groups = members.groupBy("component").agg(
        F.expr("min(struct(-point_count, spelling.city)).city AS group_city"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(members, groups, "component").select(
        "spelling.state", "spelling.city", "point_count", "group_city", "group_size"
    )
