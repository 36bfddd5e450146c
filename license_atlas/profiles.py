"""Per-state configuration: file layouts, license codes, aggregation rules and map bounds."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FeedLayout:
    """The columns and parsing options for a group of CSV feeds.

    `feeds` are listed in input order, which determines record precedence. Without `header_names`,
    files are headerless and `columns` are positional. With `can_be_wider`, headerless files may
    have extra trailing columns, and each file's column count is taken from its first record.

    The header is line 1, unless `seeks_header` is set to skip leading empty and malformed lines.
    Columns not listed in `header_names` are dropped unless `keeps_other_columns` is set.
    """

    feeds: tuple[str, ...]
    encoding: str
    columns: tuple[str, ...]
    header_names: tuple[str, ...] = ()
    needs_every_column: bool = False
    is_optional: bool = False
    can_be_wider: bool = False
    seeks_header: bool = False
    keeps_other_columns: bool = False

    def for_whole_files(self) -> "FeedLayout":
        """Return a copy for raw downloads, which may have extra lines before the header."""
        return replace(self, seeks_header=True)

    def widened(self) -> "FeedLayout":
        """Return a copy that allows extra columns in headerless files.

        Files with a header already declare their own column count.
        """
        return replace(self, can_be_wider=not self.header_names)


@dataclass(frozen=True)
class LicenseCategory:
    """A license category. A record matches when it meets all specified conditions."""

    name: str
    type_is: tuple[str, ...] = ()
    type_contains: tuple[str, ...] = ()
    subtype_is: tuple[str, ...] = ()
    in_total: bool = True

    @property
    def count_column(self) -> str:
        return f"count_{self.name}"


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class StateProfile:
    """Configuration for reading, counting and mapping one state's licenses."""

    code: str
    layout: FeedLayout
    categories: tuple[LicenseCategory, ...]
    ignores_code_case: bool
    keeps_zero_totals: bool
    box: BoundingBox

    @property
    def counts(self) -> list[str]:
        return [category.count_column for category in self.categories]


FLORIDA = StateProfile(
    code="FL",
    layout=FeedLayout(
        feeds=("Cosmetology", "Barbers"),
        encoding="ISO-8859-1",
        columns=(
            "board",
            "license_type",
            "licensee_name",
            "business_name",
            "class_code",
            "address_line1",
            "address_line2",
            "address_line3",
            "city",
            "state",
            "zip",
            "county_code",
            "license_number",
            "primary_status",
            "secondary_status",
        ),
    ),
    # Florida's license type codes.
    categories=(
        LicenseCategory("barber", type_is=("BB", "BR", "BA")),
        LicenseCategory("cosmetologist", type_is=("CL", "FV", "FB", "FS")),
        LicenseCategory("salon", type_is=("CE", "MCS")),
        LicenseCategory("barbershop", type_is=("BS",)),
        LicenseCategory("owner", type_is=("OR",), in_total=False),
        LicenseCategory(
            "school",
            type_contains=("PROV", "PVDR", "CRSE", "SPRV", "HIVC"),
            in_total=False,
        ),
    ),
    ignores_code_case=False,
    keeps_zero_totals=True,
    box=BoundingBox(lat_min=24.3, lat_max=31.1, lon_min=-87.7, lon_max=-79.8),
)

# Maps column names to their CSV header names in the Texas files.
_TEXAS_HEADERS = {
    "license_type": "LICENSE TYPE",
    "license_subtype": "LICENSE SUBTYPE",
    "license_number": "LICENSE NUMBER",
    "licensee_name": "NAME",
    "business_name": "BUSINESS NAME",
    "business_line1": "BUSINESS ADDRESS-LINE1",
    "business_line2": "BUSINESS ADDRESS-LINE2",
    "business_locality": "BUSINESS CITY, STATE ZIP",
    "mailing_line1": "MAILING ADDRESS LINE1",
    "mailing_line2": "MAILING ADDRESS LINE2",
    "mailing_locality": "MAILING ADDRESS CITY, STATE ZIP",
}

# Texas license subtype codes.
_BARBER_SUBTYPES = ("BA", "BT", "TE", "BR")
_COSMETOLOGIST_SUBTYPES = (
    "OP",
    "FA",
    "MA",
    "HW",
    "WG",
    "SH",
    "OR",
    "MR",
    "FI",
    "IN",
    "MI",
    "WI",
)
_PLACE_SUBTYPES = ("CS", "MS", "FS", "HS", "FM", "WS", "BS", "DS")
_SCHOOL_SUBTYPES = ("BC", "VS", "JC", "PS")

TEXAS = StateProfile(
    code="TX",
    layout=FeedLayout(
        feeds=(
            "barber_schools",
            "cosmo_schools",
            "practitioners",
            "establishments",
            "ce_providers",
        ),
        encoding="ISO-8859-1",
        columns=tuple(_TEXAS_HEADERS),
        header_names=tuple(_TEXAS_HEADERS.values()),
        keeps_other_columns=True,
    ),
    categories=(
        LicenseCategory(
            "barber", type_contains=("BARBER",), subtype_is=_BARBER_SUBTYPES
        ),
        LicenseCategory(
            "cosmetologist",
            type_contains=("COSMO",),
            subtype_is=_COSMETOLOGIST_SUBTYPES,
        ),
        LicenseCategory(
            "salon",
            type_contains=("COSMO", "SALON", "ESTAB"),
            subtype_is=_PLACE_SUBTYPES,
        ),
        LicenseCategory(
            "barbershop", type_contains=("BARBER", "SHOP"), subtype_is=_PLACE_SUBTYPES
        ),
        LicenseCategory("school", subtype_is=_SCHOOL_SUBTYPES),
        LicenseCategory("booth", type_contains=("BOOTH",)),
    ),
    ignores_code_case=True,
    keeps_zero_totals=False,
    box=BoundingBox(lat_min=25.8, lat_max=36.5, lon_min=-106.6, lon_max=-93.5),
)

# The Texas sales-tax registry, used to backfill missing license addresses.
REGISTRY = FeedLayout(
    feeds=("registry",),
    encoding="UTF-8",
    columns=("taxpayer_name", "outlet_address", "outlet_city", "outlet_zip"),
    header_names=("Taxpayer Name", "Outlet Address", "Outlet City", "Outlet Zip Code"),
    needs_every_column=True,
    is_optional=True,
)

# Registry industry codes for beauty businesses.
BEAUTY_TRADES = ("9101", "9102", "9103")

STATES = {profile.code: profile for profile in (FLORIDA, TEXAS)}
LAYOUTS = (FLORIDA.layout, TEXAS.layout, REGISTRY)

# Bounding box covering both states. Points outside it are geocoding errors.
MAPPED_REGION = BoundingBox(lat_min=24.0, lat_max=37.0, lon_min=-107.0, lon_max=-79.0)
