"""Lookup values of the gas feeds.

These values must match the published feeds exactly, so they are stated
here once, in their natural order.
"""

from __future__ import annotations

# Supply process codes and their display labels.
SUPPLY_PROCESSES = {
    "FPD": "Dry Production",
    "OVI": "Input Supplemental Fuels",
    "SAI": "Underground Storage Injections",
    "SAW": "Underground Storage Withdrawals",
    "VC0": "Total Consumption",
    "VG4": "Balancing Item",
}
# A supply response lacking one of these is rejected; VG4 only warns.
REQUIRED_SUPPLY_CODES = ("FPD", "OVI", "SAI", "SAW", "VC0")
WARNING_SUPPLY_CODES = ("VG4",)
EXPECTED_SUPPLY_CODES = REQUIRED_SUPPLY_CODES + WARNING_SUPPLY_CODES

# Rig basins that get rollup series, in list order.
BASINS = (
    "Permian", "Marcellus", "Haynesville", "Eagle Ford", "DJ-Niobrara", "Bakken",
    "Utica", "Cana Woodford", "Arkoma Woodford", "Ardmore Woodford", "Barnett",
    "Granite Wash", "Fayetteville", "Mississippian", "Williston",
)


def basin_slug(name: str) -> str:
    """Lower case with spaces and hyphens as underscores."""
    return name.lower().replace(" ", "_").replace("-", "_")


BASIN_SLUGS = tuple(basin_slug(b) for b in BASINS)

# Basins shown first, with what their gas comes with.
FEATURED_BASINS = (
    ("Marcellus", "pure_gas"), ("Haynesville", "pure_gas"), ("Permian", "associated"), ("Eagle Ford", "mixed"),
    ("DJ-Niobrara", "oil_basin"), ("Bakken", "oil_basin"),
)

# EU storage countries that enter the weighted fill, in list order.
EU_COUNTRIES = ("DE", "FR", "IT", "NL", "ES", "AT", "BE", "CZ", "HU", "PL")

# LNG export destination regions (ISO3 codes); anything else is Other.
EXPORT_REGIONS = {
    "Europe": (
        "NLD", "GBR", "FRA", "ESP", "ITA", "BEL", "DEU", "PRT", "POL", "GRC", "TUR",
        "FIN", "LTU", "HRV", "SVN", "AUT", "HUN", "CZE", "DNK", "SWE", "NOR", "ISL",
        "IRL", "MLT", "CYP", "SVK", "BGR", "ROU",
    ),
    "Asia": ("JPN", "KOR", "CHN", "IND", "TWN", "THA", "PAK", "BGD", "MYS", "SGP", "PHL", "VNM", "IDN"),
    "LatAm": (
        "BRA", "CHL", "ARG", "COL", "DOM", "MEX", "JAM", "PAN", "TTO", "CRI", "GTM", "HND",
        "SLV", "ECU", "PER", "VEN", "BOL",
    ),
}
EXPORT_REGION_ORDER = ("Europe", "Asia", "LatAm", "Other")
# Destination aliases remapped before the region lookup.
EXPORT_CODE_ALIASES = {"UK": "GBR", "R1": "GBR", "S48": "USA"}
# Rows describing the national aggregate rather than a destination.
NATIONAL_DUOAREA = "NUS-Z00"
NATIONAL_AREA_NAMES = ("U.S.", "US")

# Storage regions that carry a national total, in order of preference.
TOTAL_REGION_PRIORITY = ("Lower 48", "NA", "Lower48", "U.S.")
SUMMED_TOTAL_LABEL = "NA (summed)"

# EU storage metrics: curated metric name, item field, unit.
EU_METRICS = (
    ("gas_in_storage", "gas_in_storage", "TWh"),
    ("full_pct", "full", "%"),
    ("injection", "injection", "GWh"),
    ("withdrawal", "withdrawal", "GWh"),
)

# Freshness rules per dataset: how the publish date follows the latest
# period, how the next due date follows, and grace and critical days.
FRESHNESS_RULES = {
    "eia_storage": {"published": ("days", 6), "next_due": ("days_after_published", 7), "grace": 1, "critical": 7},
    "baker_hughes_weekly": {"published": ("days", 0), "next_due": ("days_after_published", 7), "grace": 1, "critical": 7},
    "gie_agsi": {"published": ("days", 1), "next_due": ("days_after_published", 1), "grace": 1, "critical": 3},
    "eia_supply": {"published": ("month_end", 2), "next_due": ("month_end", 3), "grace": 14, "critical": 30},
    "eia_lng_exports": {"published": ("month_end", 2), "next_due": ("month_end", 3), "grace": 5, "critical": 30},
}

# Default year-over-year tolerance in days per dataset.
YOY_TOLERANCE_DAYS = {"eia_storage": 10, "eia_lng_exports": 40}
DEFAULT_YOY_TOLERANCE_DAYS = 7

US_COUNTRY = "UNITED STATES"
CANADA_COUNTRY = "CANADA"
# Rig national rollups: name, country, and an optional (column, value) filter on its rows.
RIG_ROLLUPS = (
    ("us_total", US_COUNTRY, None, None),
    ("us_oil", US_COUNTRY, "drill_for", "Oil"),
    ("us_gas", US_COUNTRY, "drill_for", "Gas"),
    ("us_horizontal", US_COUNTRY, "trajectory", "Horizontal"),
    ("us_vertical", US_COUNTRY, "trajectory", "Vertical"),
    ("us_directional", US_COUNTRY, "trajectory", "Directional"),
    ("us_land", US_COUNTRY, "location", "Land"),
    ("us_offshore", US_COUNTRY, "location", "Offshore"),
    ("us_inland_waters", US_COUNTRY, "location", "Inland Waters"),
    ("canada_total", CANADA_COUNTRY, None, None),
    ("canada_oil", CANADA_COUNTRY, "drill_for", "Oil"),
    ("canada_gas", CANADA_COUNTRY, "drill_for", "Gas"),
)

# Thresholds of the classifiers.
COVER_STATUS_BOUNDS = ((0.10, "critical"), (0.30, "low"), (0.70, "normal"), (0.90, "elevated"))
FILL_LEVEL_BOUNDS = ((30.0, "low"), (60.0, "mid"))
REGIME_US_BAND = 3.0
REGIME_EU_BAND = 5.0

# Minimum payload size of a rig workbook download, in bytes.
MIN_PAYLOAD_BYTES = 1000
