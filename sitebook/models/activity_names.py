"""Predict a company's activity division from the words in its name."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_sort,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    log1p,
    lower,
    map_from_entries,
    nullif,
    regexp_extract_all,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from sitebook.functions.codes import activity_division
from sitebook.functions.text import as_text
from sitebook.operators.joins import skew_aware_join
from sitebook.plans.sites import site_field
from sitebook.storage import materialize

# Minimum document frequency. Rarer words are mostly proper names, which do not generalize.
_MIN_NAMES_PER_WORD = 3


def predict_divisions_from_names(legal_units: DataFrame) -> DataFrame:
    """Return a ``predicted_division`` for each named company, using naive Bayes on its name.

    Companies with a siren ending in 0 or 1 are held out for evaluation. Companies without
    an activity code form the scoring set.
    """
    name = nullif(as_text("denominationUniteLegale"), lit(""))
    division = activity_division(F.min(as_text("activitePrincipaleUniteLegale")))
    split = (
        when(col("known_division").isNull(), "score")
        .when(substring("siren", -1, 1).isin("0", "1"), "test")
        .otherwise("train")
    )
    words = regexp_extract_all(upper(lower("company_name")), lit(r"[\p{L}0-9]+"), 0)
    companies = materialize(
        legal_units.groupBy(site_field("siren"))
        .agg(F.min(name).alias("company_name"), division.alias("known_division"))
        .dropna(subset=["siren", "company_name"])
        .withColumns({"split_name": split, "words": array_distinct(words)})
    )
    return _with_prediction(companies).select(
        "siren", "company_name", "split_name", "known_division", "predicted_division"
    )


def _with_prediction(companies: DataFrame) -> DataFrame:
    """Fit naive Bayes on the training split and add ``predicted_division``.

    The model is a table with one row per word, so it scales to any vocabulary size. With add-one
    smoothing, a division's score is its log prior plus the sum of log(1 + count) - log(smoothed
    total) over the name's in-vocabulary words.
    """
    training = companies.filter(col("split_name") == "train")
    # Safe to collect: divisions are two-character codes, about a hundred in total.
    class_counts = (
        training.groupBy("known_division")
        .count()
        .orderBy(desc("count"), "known_division")
    )
    class_counts = dict(class_counts.collect())
    if not class_counts:
        return companies.withColumn("predicted_division", lit(None).cast("string"))

    vocabulary = materialize(_count_words_by_division(training))
    word_totals = dict(
        vocabulary.select(explode("counts")).groupBy("key").sum("value").collect()
    )
    vocab_size = max(vocabulary.count(), 1)
    divisions = lit(list(class_counts))
    log_priors = lit([math.log(count) for count in class_counts.values()])
    log_normalizers = lit(
        [
            math.log(word_totals.get(division, 0) + vocab_size)
            for division in class_counts
        ]
    )

    def score_division(division: Column, index: Column) -> Column:
        def add_log_likelihood(acc: Column, counts: Column) -> Column:
            return (
                acc
                + log1p(zeroifnull(try_element_at(counts, division)))
                - log_normalizers[index]
            )

        return aggregate("evidence", log_priors[index], add_log_likelihood)

    def build_sort_key(division: Column, index: Column) -> Column:
        return struct(
            (-score_division(division, index)).alias("loss"), index.alias("at")
        )

    company_words = companies.select("siren", explode("words").alias("word"))
    matched_words = skew_aware_join(
        company_words, vocabulary, "word", "inner", spread_by=["siren"]
    )
    # Sort the words so that the floating-point sums are deterministic for a given name.
    sorted_words = array_sort(
        collect_list(struct("word", "counts")),
        lambda a, b: when(a.word < b.word, -1).otherwise(1),
    )
    best_index = array_min(transform(divisions, build_sort_key))["at"]
    predictions = (
        matched_words.groupBy("siren")
        .agg(sorted_words["counts"].alias("evidence"))
        .select("siren", get(divisions, best_index).alias("predicted_division"))
    )
    majority_class = next(iter(class_counts))
    return companies.join(predictions, "siren", "left").fillna(
        {"predicted_division": majority_class}
    )


def _count_words_by_division(training: DataFrame) -> DataFrame:
    """Return per-division name ``counts`` for each ``word`` that meets the minimum frequency."""
    division_words = training.select("known_division", explode("words").alias("word"))
    counts = map_from_entries(collect_list(struct("known_division", "count")))
    return (
        division_words.groupBy("word", "known_division")
        .count()
        .groupBy("word")
        .agg(counts.alias("counts"), F.sum("count").alias("names"))
        .filter(col("names") >= _MIN_NAMES_PER_WORD)
        .drop("names")
    )
