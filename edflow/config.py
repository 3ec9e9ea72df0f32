"""Configuration shared by the operators: event codes, formats, zone and periods."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Time zone of every wall-clock time written in the log and the registry.
ZONE = "Europe/Paris"

# Number of record numbers per raw-log batch.
BATCH_SIZE = 1_000_000

# Reporting clock used when a caller supplies none: open stays count as present up to it.
# It is the day after the bundled extract ends (the extract's late entries run a few days past 1 April 2025).
REPORT_AS_OF = datetime(2025, 4, 8)

# Census fan-out cap: a stay counts for at most this many elapsed hours.
CENSUS_CAP_HOURS = 72

# Triage and physician waiting-time targets, in minutes.
TRIAGE_TARGET_MINUTES = 15
PHYSICIAN_TARGET_MINUTES = 60

# Actions whose payload is never split into code and detail (compared before upper-casing).
UNSPLIT_ACTIONS = ("LOGIN", "MediQual", "INFOS_CACHE", "ENR_CONSIGNE")

# Disposition keywords, matched in the lower-cased text: admitted first, then not admitted.
ADMITTED_KEYWORDS = ("hos",)
NOT_ADMITTED_KEYWORDS = ("dom", "sans", "transf")

# Room categories that count as treatment rooms for capacity and occupancy.
TREATMENT_CATEGORIES = ("BOX_CS", "SAUV")

# Staff roles counted by the staffing measures.
PHYSICIAN_ROLE = "MED"
NURSE_ROLE = "INF"

PERIODS = ("hour", "day", "week", "month")


@dataclass(frozen=True)
class EventCodes:
    """Action codes of the log that carry each stay attribute."""

    arrival: str = "DATERDV"
    triage: str = "HPECIAO"
    physician: str = "HPECMED"
    nurse: str = "HPECINF"
    decision: str = "HEURDECIS1"
    exit: str = "DHSORTIESAU"
    diagnosis: str = "DIAGP"
    severity: str = "CCMU"
    disposition: tuple[str, ...] = ("MODEDESORTIE", "REALSORTIE")
    location: str = "EVT_LOC"
    unit: str = "UFACTE"
    age: str = "AGERESU"
    triage_level: str = "GRAV"

    def milestones(self) -> dict[str, str]:
        """Milestone column name -> code, in stay-table order."""
        return {
            "arrived_at": self.arrival,
            "triaged_at": self.triage,
            "physician_at": self.physician,
            "nurse_at": self.nurse,
            "decided_at": self.decision,
            "left_at": self.exit,
        }

    def stay_codes(self) -> tuple[str, ...]:
        """Every code the stay table reads."""
        return tuple(self.milestones().values()) + (self.diagnosis, self.severity) + self.disposition


CODES = EventCodes()


@dataclass(frozen=True)
class PeriodQuery:
    """Which stays a period measure keeps and how it buckets them.

    ``sites=None`` keeps every site (null included); an empty list keeps none.
    ``start`` is inclusive and ``end`` exclusive; either may be omitted.
    Bounds are wall-clock ``datetime`` values.
    """

    period: str = "day"
    sites: tuple[str, ...] | None = None
    start: object | None = None
    end: object | None = None

    def __post_init__(self):
        if self.period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}, got {self.period!r}")


@dataclass(frozen=True)
class StaffConfig:
    """How staff activity is counted per hour."""

    roles: tuple[str, ...] = (PHYSICIAN_ROLE, NURSE_ROLE)
    active_codes: tuple[str, ...] | None = None
    count_distinct_users: bool = True
    names: dict = field(default_factory=lambda: {PHYSICIAN_ROLE: "n_physicians", NURSE_ROLE: "n_nurses"})
