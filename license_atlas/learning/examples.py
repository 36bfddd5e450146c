"""Build examples for the binary classifiers, each with `tokens`, a boolean `label` and `held_out`."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import (
    UNIT_TYPES,
    first_five_digits,
    contains_po_box,
    normalize_spacing,
    clean_address_text,
)
from license_atlas.functions.names import tokenize_name
from license_atlas.functions.text import strip_and_upper, null_if_empty, split_words
from license_atlas.learning.classifier import features
from license_atlas.operators import texas
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join_all
from license_atlas.operators.records import replace_null_markers, with_address
from license_atlas.profiles import BEAUTY_TRADES
from license_atlas.schemas import KEY

_UNIT_TYPE = f"regexp_extract(spaced, '(?:^| )({'|'.join(UNIT_TYPES)}) ', 1)"
_STARTS_WITH_DIGIT = "spaced RLIKE '^[0-9]'"


def _with_address_tokens(
    df: DataFrame, address_col: str, feature_exprs: dict[str, str]
) -> DataFrame:
    """Add `tokens`: digit-masked words and features of the normalized address, exposed as `spaced`."""
    words = split_words(F.regexp_replace("spaced", r"\d", "9"))
    normalized = df.withColumn(
        "spaced", normalize_spacing(clean_address_text(address_col))
    )
    return normalized.withColumn(
        "tokens", F.concat(words, features(feature_exprs))
    ).drop("spaced")


def with_premises_tokens(locations: DataFrame) -> DataFrame:
    """Add `tokens` from `address` and `license_count` for residential/commercial classification."""
    feature_exprs = {
        "licenses": "if(license_count < 4, license_count, 2 + floor(log2(license_count)))",
        "unit": _UNIT_TYPE,
        "unit_and_licenses": f"concat({_UNIT_TYPE}, least(license_count, 3))",
        "numbered": _STARTS_WITH_DIGIT,
    }
    return _with_address_tokens(locations, "address", feature_exprs)


def build_premises_examples(labels: DataFrame) -> DataFrame:
    """Build examples from visited addresses, labeled true if the premises are residential."""
    is_residential = (
        "CASE premises WHEN 'Residential' THEN true WHEN 'Commercial' THEN false END"
    )
    featurized = with_premises_tokens(labels)
    return featurized.selectExpr(
        "label_id", "held_out", "tokens", f"{is_residential} AS label"
    )


def with_geocode_tokens(keys: DataFrame) -> DataFrame:
    """Add `tokens` for predicting whether a location key will geocode, using only its text."""
    feature_exprs = {
        "numbered": _STARTS_WITH_DIGIT,
        "words": "least(size(split(spaced, ' ')), 8)",
        "unit": _UNIT_TYPE,
        "tidy_address": "address_clean = spaced",
        "city": "upper(city_clean)",
        "tidy_city": "city_clean = upper(trim(city_clean))",
        "state": "state",
        "zip_shape": "regexp_replace(zip_clean, '[0-9]', '9')",
    }
    return _with_address_tokens(keys, "address_clean", feature_exprs)


def build_geocode_examples(
    outcomes: DataFrame, holdout_start: datetime.datetime
) -> DataFrame:
    """Build examples from keys with a hit or miss outcome, labeled true if any request was a hit.

    Keys first sent at or after `holdout_start` are held out, giving a time-based train/test split.
    """
    keys = aggregate(
        outcomes,
        KEY,
        "bool_or(outcome = 'hit') AS label",
        "bool_or(outcome = 'miss') AS missed",
        "min(sent_at) AS first_sent_at",
    )
    held_out = (F.col("first_sent_at") >= F.lit(holdout_start)).alias("held_out")
    return with_geocode_tokens(keys.filter("label OR missed")).select(
        *KEY, "label", held_out, "tokens"
    )


def _comparison_fields(
    name_col: str, city_col: str, zip_code: Column, **extra_fields: Column
) -> Column:
    """Build the struct used to compare licenses and outlets. `street` is the number and first word."""
    fields = {
        "name": tokenize_name(name_col),
        "street": null_if_empty(F.regexp_extract("address_clean", r"^\d\S* \S+", 0)),
        "city": null_if_empty(strip_and_upper(city_col)),
        "zip": zip_code,
        **extra_fields,
    }
    return F.struct(*[value.alias(field) for field, value in fields.items()])


def with_registry_pair_tokens(
    pairs: DataFrame, licenses: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Add `tokens` comparing the records referenced by each pair's `license_ord` and `outlet_ord`."""
    licensee_fields = _comparison_fields(
        "licensee_name", "own_city", F.col("own_zip"), feed=F.col("source_file")
    )
    taxpayer_fields = _comparison_fields(
        "taxpayer_name",
        "outlet_city",
        first_five_digits("outlet_zip"),
        beauty=F.col("industry_code").isin(*BEAUTY_TRADES),
        po_box=contains_po_box("outlet_address"),
    )
    # Few records appear in a pair, so filter with a semi join before parsing addresses.
    licenses, outlets = (
        records.join(
            pairs.selectExpr(f"{ordinal_col} AS row_ord").distinct(),
            "row_ord",
            "left_semi",
        )
        for records, ordinal_col in ((licenses, "license_ord"), (outlets, "outlet_ord"))
    )
    licensees = texas.with_own_address(licenses).select(
        F.col("row_ord").alias("license_ord"), licensee_fields.alias("a")
    )
    taxpayers = with_address(
        replace_null_markers(outlets), "outlet_address", F.lit(None)
    ).select(F.col("row_ord").alias("outlet_ord"), taxpayer_fields.alias("b"))
    lookups = [(licensees, ["license_ord"]), (taxpayers, ["outlet_ord"])]
    joined = lookup_join_all(pairs, lookups, spread_by="pair_id")

    name_diffs = joined.selectExpr(
        "*",
        "array_join(array_except(a.name, b.name), '') AS only_a",
        "array_join(array_except(b.name, a.name), '') AS only_b",
        "size(filter(array_intersect(a.name, b.name), word -> length(word) > 1)) AS shared",
    )
    comparisons = name_diffs.selectExpr(
        "*",
        """CASE WHEN shared IS NULL THEN 'unknown'
                WHEN only_a = '' AND only_b = '' THEN 'same'
                WHEN length(only_a) + length(only_b) = 1 THEN 'initial left out'
                WHEN length(only_a) = 1 AND length(only_b) = 1 THEN 'other initial'
                WHEN levenshtein(only_a, only_b, 1) >= 0 THEN 'one slip'
                WHEN levenshtein(only_a, only_b, 2) >= 0 THEN 'two slips'
                WHEN shared > 0 THEN 'related'
                ELSE 'other' END AS names""",
        """CASE WHEN a.street = b.street THEN 'same street'
                WHEN a.zip = b.zip THEN 'same zip'
                WHEN a.city = b.city THEN 'same city'
                WHEN a.city != b.city OR a.zip != b.zip THEN 'elsewhere'
                ELSE 'unknown' END AS places""",
    )
    feature_exprs = {
        "names": "names",
        "places": "places",
        "trade": "b.beauty",
        "po_box": "b.po_box",
        "feed": "a.feed",
        "names_and_places": "struct(names, places)",
        "names_and_trade": "struct(names, b.beauty)",
        "names_and_length": "struct(names, least(size(a.name), 4))",
        "names_and_order": "struct(names, get(a.name, 0) = get(b.name, 0))",
        "places_and_trade": "struct(places, b.beauty)",
        "places_and_feed": "struct(places, a.feed, a.street IS NULL)",
    }
    return comparisons.select(*pairs.columns, features(feature_exprs).alias("tokens"))


def build_registry_examples(
    pairs: DataFrame, licenses: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Build examples from manually reviewed pairs, labeled true if licensee and taxpayer match."""
    featurized = with_registry_pair_tokens(pairs, licenses, outlets)
    return featurized.selectExpr("pair_id", "held_out", "tokens", "is_match AS label")
