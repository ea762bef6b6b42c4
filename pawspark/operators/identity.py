"""Likely-same-person clusters of adoption requests.

Requests link through a shared e-mail key or phone key; clusters are the
connected components.  Every request links to the first request with the same key, so
there is one link per request and key, never one per pair of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawspark.functions import email_key, phone_key
from pawspark.operators.components import connected_components


def request_keys(adoptions: DataFrame) -> DataFrame:
    """(id, key): the non-empty e-mail key and the phone key of a request."""
    e = adoptions.select("id", F.concat(F.lit("e:"), F.nullif(email_key("adopter_email"),
                                                             F.lit(""))).alias("key"))
    p = adoptions.select("id", F.concat(F.lit("p:"), phone_key("adopter_phone")).alias("key"))
    return e.unionByName(p).where(F.col("key").isNotNull())


def adopter_clusters(adoptions: DataFrame) -> DataFrame:
    """(id, cluster_id, cluster_size) for every request."""
    keys = request_keys(adoptions)
    first = keys.groupBy("key").agg(F.min("id").alias("first"))
    linked = connected_components(keys.join(first, "key").select("id", "first"))
    labels = (adoptions.select("id").join(linked.withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("component", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("id", F.col("label").alias("cluster_id"), "cluster_size"))
