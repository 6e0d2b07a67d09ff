"""Impute the priority district status of sites without geolocation from nearby sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    lit,
    log2,
    regexp_extract,
    when,
)

from sitebook.functions.codes import is_district_code
from sitebook.operators.joins import skew_aware_join
from sitebook.plans.sites import ADDRESS_FIELDS, select_sites
from sitebook.storage import materialize

_LOCATION_KEYS = ["commune", "street", "stretch"]

# Weight of the parent area's rate at each level, as a pseudo-count of sites. Most streets are
# entirely inside or outside a district, so one labeled site on a street is nearly conclusive.
_COMMUNE_PRIOR = 2.0
_STREET_PRIOR = 0.4
_STRETCH_PRIOR = 2.0


def estimate_district_probabilities(
    establishments: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Estimate each site's probability of being in a district from nearby labeled sites.

    Rates are smoothed hierarchically: national, commune, street, then house number range.
    Levels with fewer observations shrink more toward their parent's rate. Sites with a siret
    ending in 0 are held out for evaluation.
    """
    code = col("plg_qp24")
    labels = (
        geolocation.filter(code != "")
        .groupBy("siret")
        .agg(bool_or(is_district_code(code)).alias("known_qpv"))
    )
    split = (
        when(col("known_qpv").isNull(), "score")
        .when(col("siret").endswith("0"), "test")
        .otherwise("train")
    )
    examples = materialize(
        select_sites(establishments, "commune_code", *ADDRESS_FIELDS)
        .join(labels, "siret", "left")
        .select("siret", split.alias("split_name"), "known_qpv", *_location_columns())
    )
    scored = skew_aware_join(
        examples,
        _estimate_location_rates(examples),
        _LOCATION_KEYS,
        spread_by=["siret"],
    )
    return scored.select("siret", "split_name", "known_qpv", "qpv_probability")


def _location_columns() -> list[Column]:
    """Return the location join keys, with sentinel values for missing parts so none is null."""
    house_number = regexp_extract("street_number", "[0-9]+", 0).try_cast("int")
    # Low house numbers are the most common, so each bucket is twice as wide as the previous one.
    number_bucket = floor(log2(house_number + 4.0))
    commune = coalesce("commune_code", concat(lit("postal "), "postal_area"), lit(""))
    return [
        commune.alias("commune"),
        coalesce("street_name", lit("")).alias("street"),
        coalesce(number_bucket, lit(-1)).alias("stretch"),
    ]


def _estimate_location_rates(examples: DataFrame) -> DataFrame:
    """Estimate ``qpv_probability`` for every location in the data, using training labels only."""
    is_train = col("split_name") == "train"
    count_aggs = [
        count_if(is_train).alias("seen"),
        count_if(is_train & col("known_qpv")).alias("hits"),
    ]
    train_count, positive_count = examples.agg(*count_aggs).first()

    def smooth_rate(
        parent_rate: Column, prior_weight: float, positives: Column, total: Column
    ) -> Column:
        return (positives + prior_weight * parent_rate) / (total + prior_weight)

    national_rate = lit((positive_count + 1) / (train_count + 2))
    commune_rate = smooth_rate(national_rate, _COMMUNE_PRIOR, col("hits"), col("seen"))
    communes = (
        examples.groupBy("commune")
        .agg(*count_aggs)
        .select("commune", commune_rate.alias("rate"))
    )
    locations = skew_aware_join(
        examples.groupBy(*_LOCATION_KEYS).agg(*count_aggs),
        communes,
        "commune",
        spread_by=["street"],
        left_keys=examples,
    )

    # A street has at most about thirty house number buckets, so window partitions are small.
    street_window = Window.partitionBy("commune", "street")
    street_rate = smooth_rate(
        col("rate"),
        _STREET_PRIOR,
        F.sum("hits").over(street_window),
        F.sum("seen").over(street_window),
    )
    probability = (
        when(col("street") == "", col("rate"))
        .when(col("stretch") < 0, street_rate)
        .otherwise(smooth_rate(street_rate, _STRETCH_PRIOR, col("hits"), col("seen")))
    )
    return locations.select(*_LOCATION_KEYS, probability.alias("qpv_probability"))
