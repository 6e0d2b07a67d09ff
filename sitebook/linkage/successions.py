"""Traverse the register's succession links to find current successors and original sites."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from sitebook.functions.dates import age_in_years
from sitebook.functions.text import as_text
from sitebook.layout import ACTIVE, CLOSED, PREDECESSOR, STATE, SUCCESSOR
from sitebook.operators.graphs import propagate_min_value, find_terminal_nodes
from sitebook.operators.joins import skew_aware_join
from sitebook.plans.sites import (
    ADDRESS_FIELDS,
    get_known_district_statuses,
    select_sites,
)
from sitebook.storage import materialize


def find_business_origins(
    establishments: DataFrame, links: DataFrame, as_of: date
) -> DataFrame:
    """Return each site's oldest ancestor (possibly itself) and the business age measured from it.

    Only links with economic continuity are followed. Paths may pass through sirets that are
    missing from the stock snapshot.
    """
    site_dates = materialize(select_sites(establishments, "created", "closed"))
    self_origin = when(col("created").isNotNull(), struct("created", "siret"))
    origins = propagate_min_value(
        _continuity_links(links),
        site_dates.select("siret", self_origin).toDF("node", "value"),
    )

    origin = coalesce("value", self_origin)
    return site_dates.join(
        origins.withColumnRenamed("node", "siret"), "siret", "left"
    ).select(
        "siret",
        origin.siret.alias("origin_siret"),
        origin.created.alias("origin_date"),
        age_in_years(origin.created, col("closed"), as_of).alias("business_age"),
    )


def resolve_final_successors(establishments: DataFrame, links: DataFrame) -> DataFrame:
    """Return the final site and the ``outcome`` of each closed site's succession chain.

    The traversal follows each site's latest link and stops at the first ``active`` site. It may
    also reach a ``dead_end``, or enter a ``cycle``, which has no final site.
    """
    site_statuses = materialize(
        select_sites(
            establishments.filter(col(STATE).isin(ACTIVE, CLOSED)), "is_active"
        )
    )
    active_sites = site_statuses.filter("is_active")
    edges = _latest_links(links).join(
        active_sites.selectExpr("siret AS node"), "node", "left_anti"
    )

    terminal_nodes = skew_aware_join(
        find_terminal_nodes(edges),
        active_sites.toDF("end", "ends_active"),
        "end",
        spread_by=["node"],
    )
    has_successor = col("node").isNotNull()
    outcome = (
        when(col("ends_active"), "active")
        .when(has_successor & col("end").isNull(), "cycle")
        .otherwise("dead_end")
    )
    closed_sites = site_statuses.filter(~col("is_active"))
    return closed_sites.join(
        terminal_nodes, col("siret") == col("node"), "left"
    ).select(
        "siret",
        outcome.alias("outcome"),
        when(has_successor, col("end")).otherwise(col("siret")).alias("final_siret"),
        when(has_successor, col("hops")).otherwise(0).cast("int").alias("hops"),
    )


def count_district_moves(
    establishments: DataFrame, links: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Count business moves into, out of and within each district, and compute its ``net_gain``.

    A move counts only if the district status of both sites is known. Otherwise sites without
    geolocation would be treated as outside any district. A link between two sites with the same
    postal code, street and number (or both without a number) is a takeover and is excluded.
    """
    sites_with_address = select_sites(establishments, *ADDRESS_FIELDS).dropna(
        subset=["postal_area", "street_name"]
    )
    addresses = sites_with_address.select("siret", struct(*ADDRESS_FIELDS))
    site_locations = materialize(
        get_known_district_statuses(geolocation).join(addresses, "siret", "left")
    )
    edges = _continuity_links(links)
    moves = edges.distinct()
    for join_key, prefix in (("source", "old"), ("target", "new")):
        locations = site_locations.toDF(join_key, f"{prefix}_code", f"{prefix}_address")
        moves = skew_aware_join(
            moves,
            locations,
            join_key,
            "inner",
            spread_by=edges.columns,
            left_keys=edges,
        )
    moves = moves.filter(coalesce(col("old_address") != col("new_address"), lit(True)))

    old_code = col("old_code")
    new_code = col("new_code")
    district = col("qpv_code")
    return (
        moves.withColumn("qpv_code", explode(array_distinct(array(old_code, new_code))))
        .dropna(subset="qpv_code")
        .groupBy(district)
        .agg(
            count_if(~old_code.eqNullSafe(district)).alias("moved_in"),
            count_if(~new_code.eqNullSafe(district)).alias("moved_out"),
            count_if(old_code == new_code).alias("moved_within"),
        )
        .withColumn("net_gain", col("moved_in") - col("moved_out"))
    )


def _continuity_links(links: DataFrame) -> DataFrame:
    """Return ``source`` to ``target`` edges with economic continuity, excluding self-loops."""
    source = as_text(PREDECESSOR)
    target = as_text(SUCCESSOR)
    continuity_links = links.filter(col("continuiteEconomique") & (source != target))
    return continuity_links.select(source.alias("source"), target.alias("target"))


def _latest_links(links: DataFrame) -> DataFrame:
    """Return each predecessor's latest successor as ``next``, breaking ties by smallest siret."""
    node = as_text(PREDECESSOR)
    successor = as_text(SUCCESSOR)
    link_day = unix_date("dateLienSuccession")
    sort_key = struct(link_day.isNull(), -link_day, successor)
    return (
        links.filter(node != successor)
        .groupBy(node.alias("node"))
        .agg(min_by(successor, sort_key).alias("next"))
    )
