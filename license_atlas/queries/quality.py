"""Data quality reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from license_atlas.operators import quality, spellings
from license_atlas.operators.locations import union_states
from license_atlas.profiles import FLORIDA, STATES, StateProfile
from license_atlas.queries import resolve_output_dir
from license_atlas.sources.inputs import Inputs
from license_atlas.sources.tables import publish


def _for_each_state(
    inputs: Inputs, check: Callable[[DataFrame, StateProfile], DataFrame]
) -> DataFrame:
    extracts = inputs.licenses_by_state()
    return union_states(
        {state: check(df, STATES[state]) for state, df in extracts.items()}
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per feed: missing, padded and distinct counts, and max length."""
    return _for_each_state(Inputs(spark, data_dir), quality.profile_columns)


def unclassified_license_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List license types with no category, so that none is silently dropped from the map."""
    return _for_each_state(Inputs(spark, data_dir), quality.find_unclassified_codes)


def duplicate_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate license numbers, distinguishing exact duplicates from conflicting records."""
    return _for_each_state(
        Inputs(spark, data_dir), quality.find_duplicate_license_numbers
    )


def direction_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Florida locations where dropping street directionals merges different buildings."""
    return quality.find_direction_collisions(Inputs(spark, data_dir)["fl_licenses"])


def spelling_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate locations caused by address variants such as ST and STREET, or STE and #."""
    return spellings.find_address_variants(Inputs(spark, data_dir)["stored_locations"])


def backfill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of each Texas backfill source on licenses with a known address."""
    inputs = Inputs(spark, data_dir)
    return quality.evaluate_backfill_accuracy(
        inputs["tx_licenses"], inputs.optional("tax_outlets")
    )


def misplaced_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Texas locations whose backfilled street address belongs to a different ZIP."""
    inputs = Inputs(spark, data_dir)
    return quality.find_misplaced_backfills(
        inputs["tx_licenses"], inputs.optional("tax_outlets")
    )


def repair_city_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the ZIP's majority city for Florida licenses with a missing or different city."""
    return quality.suggest_city_corrections(
        Inputs(spark, data_dir)["fl_licenses"], FLORIDA.code
    )


def validate_state_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the state exports, write them partitioned by verdict and return all violations."""
    validated_df = quality.with_violations(Inputs(spark, data_dir)["state_exports"])
    labeled_df = validated_df.selectExpr(
        "*", "if(size(violations) = 0, 'clean', 'violating') AS verdict"
    )
    published_df = publish(
        labeled_df, f"{resolve_output_dir(spark, out_dir)}/checked_exports", ["verdict"]
    )
    return published_df.filter("verdict = 'violating'").selectExpr(
        "point_id", "explode(violations) AS violation", "state"
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of 200 locations per state and address type for manual review."""
    return quality.stratified_sample(
        Inputs(spark, data_dir)["stored_locations"], seed=seed
    )
