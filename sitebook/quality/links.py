"""Detect succession links that form cycles or are inconsistent with the establishments table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from sitebook.functions.text import as_text
from sitebook.layout import PREDECESSOR, SUCCESSOR
from sitebook.operators.cycles import find_cycle_edges
from sitebook.operators.joins import skew_aware_join
from sitebook.plans.sites import select_sites


def find_link_problems(establishments: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per distinct succession link and detected ``problem``."""
    edges = links.select(
        as_text(PREDECESSOR).alias("old_siret"),
        as_text(SUCCESSOR).alias("new_siret"),
        col("dateLienSuccession").alias("handover_date"),
    )
    edge_keys = ["old_siret", "new_siret"]
    cycle_edges = find_cycle_edges(
        edges.select(edge_keys).toDF("source", "target")
    ).toDF(*edge_keys)
    enriched_edges = edges.distinct().join(
        cycle_edges.withColumn("loops", lit(True)), edge_keys, "left"
    )
    site_dates = select_sites(establishments, "created", "closed").select(
        "siret", struct("created", "closed")
    )
    for side in ("old", "new"):
        join_key = f"{side}_siret"
        enriched_edges = skew_aware_join(
            enriched_edges,
            site_dates.toDF(join_key, side),
            join_key,
            spread_by=edges.columns,
            left_keys=edges,
        )

    predecessor = col("old")
    successor = col("new")
    handover_date = col("handover_date")
    checks = {
        "link_to_itself": col("old_siret") == col("new_siret"),
        "on_cycle": col("loops"),
        "unknown_predecessor": predecessor.isNull(),
        "unknown_successor": successor.isNull(),
        "predecessor_not_yet_created": predecessor.created > handover_date,
        "successor_already_closed": successor.closed < handover_date,
    }
    problem = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return enriched_edges.select(*edges.columns, problem.alias("problem")).dropna(
        subset="problem"
    )
