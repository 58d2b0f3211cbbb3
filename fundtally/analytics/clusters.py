"""Cluster register records into connected components based on shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.functions.instructions import has_ids, match_name
from fundtally.functions.text import is_false_like, normalize_text, null_if_in
from fundtally.operators.components import with_component
from fundtally.operators.keyed import attach
from fundtally.operators.register import drop_blank_rows
from fundtally.schemas import POSITION_KEYS
from fundtally.session import materialize

# Placeholder values for a missing account or family id, after trimming and lowercasing.
_NULL_ID_PLACEHOLDERS = ("", "nan", "none")


def investment_clusters(register: DataFrame) -> DataFrame:
    """Cluster instructions into investments, linking those that share a position or both a family and a fund name.

    An investment is open if any of its instructions is unfunded. Unlike in the report, open status
    propagates transitively, and rows are never linked just because their ids are null.
    """
    link_columns = {
        "family": null_if_in(normalize_text("top_owner")),
        "fund": null_if_in(F.lower(match_name())),
    }
    rows = drop_blank_rows(register).withColumns(
        {**link_columns, "unfunded": is_false_like("fully_funded")}
    )
    # Collapse each position's rows into a single graph node, identified by their minimum `src_order`.
    positions = (
        register.filter(has_ids())
        .groupBy(*POSITION_KEYS)
        .agg(F.min("src_order").alias("first_order"))
    )
    node_id = F.coalesce("first_order", "src_order").alias("member")
    rows = materialize(
        attach(rows, positions, POSITION_KEYS).select(
            "src_order", node_id, *link_columns, "unfunded"
        )
    )

    labelled = with_component(
        rows,
        rows.dropna(subset=list(link_columns)),
        "member",
        list(link_columns),
        "cluster_id",
    )
    clusters = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_rows"), F.bool_or("unfunded").alias("is_open")
    )
    return attach(labelled.select("src_order", "cluster_id"), clusters, ["cluster_id"])


def owner_households(register: DataFrame) -> DataFrame:
    """Cluster legal owners by shared account or family id. Multiple family ids in a household suggest a data error."""
    identifiers = [
        null_if_in(normalize_text(name), _NULL_ID_PLACEHOLDERS).alias(name)
        for name in ("account", "top_owner_id")
    ]
    owners = register.filter(F.col("owner_id").isNotNull()).select(
        "owner_id", *identifiers
    )
    edges = materialize(
        owners.unpivot("owner_id", None, "kind", "identifier").distinct()
    )

    labelled = with_component(
        edges, edges.dropna(), "owner_id", ["kind", "identifier"], "household_id"
    )
    family_id = F.when(F.col("kind") == "top_owner_id", F.col("identifier"))
    households = labelled.groupBy("household_id").agg(
        F.count_distinct("owner_id").alias("owners"),
        F.count_distinct(family_id).alias("family_ids"),
    )
    return attach(
        labelled.select("owner_id", "household_id").distinct(),
        households,
        ["household_id"],
    )
