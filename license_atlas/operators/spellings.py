"""Match address variants and suites of the same building that have different location keys.

The location key must not change because the geocode cache depends on it. These reports instead
compare postal-format addresses within a state and five-digit ZIP.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import to_postal_format, strip_unit, zip5
from license_atlas.functions.geometry import distance_m, in_state_bbox
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join, materialize_for_size_estimate
from license_atlas.schemas import KEY
from license_atlas.sources.scratch import stage

_ADDRESS_KEY = ["state", "zip5", "postal_address"]
_BUILDING_KEY = ["state", "zip5", "building"]


def _with_postal_address(df: DataFrame) -> DataFrame:
    """Add postal address columns, keeping only addresses that start with a house number.

    Without a house number, identical addresses may refer to different places.
    """
    numbered_addresses = df.filter(F.col("address_clean").rlike(r"^\d"))
    return numbered_addresses.withColumns(
        {"zip5": zip5("zip_clean"), "postal_address": to_postal_format("address_clean")}
    ).withColumn("building", strip_unit("postal_address"))


def find_address_variants(locations: DataFrame) -> DataFrame:
    """Return one row per variant of each address with several, e.g. `1 OAK ST` and `1 OAK STREET`.

    `usual_address` is the variant with the most licenses, with ties broken lexicographically.
    """
    variants = stage(
        aggregate(
            _with_postal_address(locations),
            [*_ADDRESS_KEY, "address_clean"],
            "sum(total_licenses) AS licenses",
        )
    )
    multi_variant_groups = aggregate(
        variants,
        _ADDRESS_KEY,
        "min(struct(-licenses, address_clean)).address_clean AS usual_address",
        "count(*) AS spellings",
        "sum(licenses) AS place_licenses",
    ).filter("spellings > 1")
    return lookup_join(
        variants,
        materialize_for_size_estimate(multi_variant_groups),
        _ADDRESS_KEY,
        spread_by="address_clean",
        how="inner",
    )


def impute_points_from_building(
    locations: DataFrame, points: DataFrame, max_spread_m: float = 250
) -> DataFrame:
    """Impute coordinates for locations missing from `points` using other keys in their building.

    `points` has one row per key. Points outside their state are ignored. A building's minimum
    (lat, lon) is used only if the diagonal of its points' bounding box is at most `max_spread_m`.
    """
    bbox_exprs = {
        "south": "min(lat)",
        "west": "min(lon)",
        "north": "max(lat)",
        "east": "max(lon)",
    }
    buildings = aggregate(
        _with_postal_address(points.filter(in_state_bbox("state"))),
        _BUILDING_KEY,
        "count(*) AS cached_keys",
        "min(struct(lat, lon)) AS point",
        *[f"{expr} AS {name}" for name, expr in bbox_exprs.items()],
    ).filter(distance_m(*bbox_exprs) <= max_spread_m)
    keys = locations.select("location_id", *KEY)
    uncached = lookup_join(
        keys, points.select(*KEY), KEY, spread_by="location_id", how="left_anti"
    )
    candidates = stage(
        _with_postal_address(uncached).select("location_id", *_BUILDING_KEY)
    )
    imputed = lookup_join(
        candidates, buildings, _BUILDING_KEY, spread_by="location_id", how="inner"
    )
    return imputed.select("location_id", "building", "cached_keys", "point.*")
