"""Anomaly scoring for sites that may be registered in a district only to claim its benefits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    lit,
    log,
    log2,
    struct,
    trunc,
    when,
    year,
)

from sitebook.functions.dates import DAYS_PER_YEAR, try_parse_date
from sitebook.functions.geometry import array_total
from sitebook.layout import CEASED, PLACEHOLDER_YEAR, UNSTAFFED_BANDS
from sitebook.operators.joins import skew_aware_join
from sitebook.plans.sites import (
    ADDRESS_FIELDS,
    filter_active,
    site_field,
    select_sites_with_district,
)
from sitebook.storage import materialize

_ID_COLUMNS = ("siret", "siren", "qpv_code")


def rank_suspicious_sites(
    establishments: DataFrame, legal_units: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return every active district site with its rank, score, main reason and warning signals.

    There is no labelled data, so each signal is scored by rarity: the negative log of the
    fraction of district sites that reach its order of magnitude. Scores are summed across signals
    (as in Li et al., "ECOD", 2022), and ties share a rank. A high rank flags a site for review;
    it does not establish wrongdoing.
    """
    signal_exprs = {
        name: greatest(expr, lit(0)) for name, expr in _warning_signals().items()
    }
    features_df = _build_district_site_features(
        establishments, legal_units, geolocation
    )
    signals_df = materialize(
        features_df.withColumns(signal_exprs).select(*_ID_COLUMNS, *signal_exprs)
    )
    level_exprs = {f"{name}_level": ceil(log2(col(name) + 1)) for name in signal_exprs}
    binned_df = signals_df.withColumns(level_exprs)

    # There are few distinct combinations of levels, so the windows run over a small aggregate
    # and ranking needs no global sort of the sites.
    def cumulative_site_count(*order_cols: Column) -> Column:
        return F.sum("count").over(Window.orderBy(*order_cols))

    rarity_exprs = [
        struct(
            log(cumulative_site_count() / cumulative_site_count(desc(level))).alias(
                "rarity"
            ),
            lit(name).alias("signal"),
        )
        for name, level in zip(signal_exprs, level_exprs)
    ]
    score = col("suspicion_score")
    level_scores_df = (
        binned_df.groupBy(*level_exprs)
        .count()
        .withColumn("rarities", array(*rarity_exprs))
        .withColumn("suspicion_score", array_total(col("rarities.rarity")))
        .select(
            *level_exprs,
            (cumulative_site_count() - cumulative_site_count(score) + 1).alias(
                "suspicion_rank"
            ),
            score,
            when(score > 0, array_max("rarities")["signal"]).alias("main_reason"),
        )
    )
    ranked_df = skew_aware_join(
        binned_df, materialize(level_scores_df), list(level_exprs), spread_by=["siret"]
    )
    return ranked_df.select(
        *_ID_COLUMNS, "suspicion_rank", "suspicion_score", "main_reason", *signal_exprs
    )


def _warning_signals() -> dict[str, Column]:
    """Return signal expressions: 0 or null for an ordinary business, higher if more suspicious."""
    is_head_office = col("is_head_office")
    is_unstaffed_head_office = is_head_office & ~col("is_staffed")
    owner_age = floor(datediff("created", "founded") / DAYS_PER_YEAR)
    has_valid_founding_date = year("founded") > PLACEHOLDER_YEAR
    return {
        # Many owners share the address (a possible mail drop) or registered there in the same month.
        "other_owners_at_address": col("neighbours"),
        "same_month_arrivals": col("arrivals"),
        # The head office is in the district while the work is done elsewhere.
        "staffed_sites_outside": when(is_unstaffed_head_office, col("workplaces")),
        # An established owner moved its head office into the district.
        "years_before_moving_in": when(
            is_head_office & has_valid_founding_date, owner_age
        ),
        # The owner has ceased trading or is missing from the register.
        "owner_not_in_business": coalesce("is_ceased", lit(True)).cast("long"),
    }


def _build_district_site_features(
    establishments: DataFrame, legal_units: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return active district sites enriched with address and owner features."""
    fields = ("siren", "is_head_office", "staff_band", "created", *ADDRESS_FIELDS)
    active_sites_df = materialize(
        select_sites_with_district(
            filter_active(establishments), geolocation, *fields
        ).withColumns(
            {
                "month": trunc("created", "month"),
                "is_staffed": ~col("staff_band").isin(*UNSTAFFED_BANDS),
            }
        )
    )
    other_owner_count = greatest(count_distinct("siren") - 1, lit(0))
    with_address_df = active_sites_df.dropna(subset=ADDRESS_FIELDS)
    owners_df = legal_units.groupBy(site_field("siren")).agg(
        F.min(try_parse_date(col("dateCreationUniteLegale"))).alias("founded"),
        (count_if(col("etatAdministratifUniteLegale") == CEASED) > 0).alias(
            "is_ceased"
        ),
    )
    staffed_outside_counts_df = (
        active_sites_df.filter(col("is_staffed") & ~col("is_qpv"))
        .groupBy("siren")
        .agg(count("*").alias("workplaces"))
    )
    lookups_by_join_keys = {
        ADDRESS_FIELDS: with_address_df.groupBy(*ADDRESS_FIELDS).agg(
            other_owner_count.alias("neighbours")
        ),
        (*ADDRESS_FIELDS, "month"): with_address_df.groupBy(
            *ADDRESS_FIELDS, "month"
        ).agg(other_owner_count.alias("arrivals")),
        ("siren",): owners_df.join(staffed_outside_counts_df, "siren", "full"),
    }

    features_df = district_sites_df = active_sites_df.filter("is_qpv")
    for join_keys, lookup_df in lookups_by_join_keys.items():
        features_df = skew_aware_join(
            features_df,
            lookup_df,
            join_keys,
            spread_by=["siret"],
            left_keys=district_sites_df,
        )
    return features_df
