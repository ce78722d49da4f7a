"""Cluster documents by the connected components of their fingerprint graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.graph import connected_components, with_component
from feedloom.operators.skew import salted_join


def assign_component_ids(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``fingerprint`` with its connected component.

    ``component`` is the minimum fingerprint in the component, and ``component_id`` is the minimum ``doc_id``.
    """
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    members_df = with_component(distinct_df, "fingerprint", connected_components(edges))
    component_ids_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled_df = salted_join(
        members_df, component_ids_df, ["component"], F.col("fingerprint"), "inner"
    )
    return labelled_df.select("fingerprint", "component", "component_id")
