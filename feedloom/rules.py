"""Business rules for a pipeline run. Override any of them with ``dataclasses.replace(DEFAULT_RULES, ...)``."""

from collections.abc import Mapping
from dataclasses import dataclass, field

UNKNOWN_MODE = "non renseigné"
OTHER_MODE = "autres"
RAIL_MODE = "train"
BUS_MODE = "bus"
ON_DEMAND_SUFFIX = " TAD"

# Basic and extended GTFS route_type codes for each mode, ordered from heavy rail down. Ranges are inclusive.
MODE_CODES = {
    "train": "2 100-117",
    "métro": "1 400-405",
    "tramway": "0 5 900-906",
    "bus": "3 11 200-209 700-716 800",
    "autres": "4 6 7 12 1000 1100 1200 1300-1307 1400 1500-1507 1700-1702",
}

# Precedence when several modes share a line name. The lowest number has the highest priority.
MODE_PRIORITY = {"train": 1, "métro": 2, "tramway": 3, "bus": 4, "bus TAD": 4}
LOWEST_PRIORITY = 999

# Words removed when normalizing stop names. "est" is deliberately omitted: in a stop name it means east.
STOPWORDS = tuple(
    "arrivee au aux ce dans de depart des du elle elles en et hall il ils je la le les mon ne nous ou par pas "
    "plus pour que qui rer sa se ses son sous sur terminus ton tu un une vous".split()
)

# Whole-word abbreviations applied when normalizing stop names.
ABBREVIATIONS = {
    "avenue": "av",
    "boulevard": "bd",
    "chemin": "ch",
    "route": "rte",
    "saint": "st",
    "sainte": "ste",
}

# Geographic levels in the catalog, most specific first.
GEO_RANKS = {"commune": 0, "epci": 1, "departement": 2, "region": 3, "pays": 4}
UNKNOWN_GEO_RANK = 99

# Official codes of the regions that publish an aggregate feed.
REGION_CODES = {
    "centre val de loire": "24",
    "normandie": "28",
    "grand est": "44",
    "pays de la loire": "52",
    "bretagne": "53",
    "nouvelle aquitaine": "75",
    "auvergne rhone alpes": "84",
}

# SIREN numbers that the coverage audit never reports as missing from an aggregate feed.
EXCLUDED_SIRENS = tuple(
    "200052264 200053403 200053726 200053742 200053759 200053767 200053791 "
    "200076958 229850003 231300021 233500016 234400034 234500023 239730013".split()
)


@dataclass(frozen=True)
class NameRules:
    """Rules for normalizing stop names for matching and formatting them for display."""

    stopwords: tuple[str, ...] = STOPWORDS
    abbreviations: Mapping[str, str] = field(default_factory=ABBREVIATIONS.copy)
    #: Character transliterations, such as "œ" to "oe". Accents are always stripped.
    spellings: Mapping[str, str] = field(default_factory=dict)
    #: Whether a name that is empty after normalization falls back to its lowercase form instead of the original.
    lower_fallback: bool = True
    #: Whether to collapse repeated whitespace inside display names.
    collapse_spaces: bool = False


@dataclass(frozen=True)
class Rules:
    """All settings, apart from the run date, that determine the content of the national table."""

    names: NameRules = field(default_factory=NameRules)
    mode_codes: Mapping[str, str] = field(default_factory=MODE_CODES.copy)
    mode_priority: Mapping[str, int] = field(default_factory=MODE_PRIORITY.copy)
    #: First and last hour of the morning peak, inclusive. The default covers 07:00:00 to 08:59:59.
    peak_hours: tuple[int, int] = (7, 8)
    #: Whether a service that is both added and removed on the same date is treated as active.
    additions_win: bool = False
    #: Whether the main mode for a line name is resolved per agency instead of per feed.
    main_mode_per_agency: bool = False
    #: Whether to keep routes with no short name unchanged instead of using the long name or dropping them.
    nameless_routes: bool = False
    #: Whether a line is represented at a station by its most frequent route instead of its lowest route ID.
    busiest_variant: bool = True
    #: Unknown modes are mapped to "autres" when their share of national rows is strictly below this threshold.
    rare_unknown_share: float = 0.001
    #: Coordinate precision of the deduplication grid, in decimal places; 3 is about 111 m of latitude.
    grid_decimals: int = 3
    #: Deduplication steps, in execution order.
    dedup_steps: tuple[str, ...] = ("same place", "same ids", "same cell")

    @property
    def peak_seconds(self) -> tuple[int, int]:
        """Inclusive bounds of the morning peak, in seconds since the start of the service day."""
        first_hour, last_hour = self.peak_hours
        return first_hour * 3600, (last_hour + 1) * 3600 - 1


DEFAULT_RULES = Rules()
