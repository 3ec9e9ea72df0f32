"""The stay model as one lazily composed plan over the raw inputs.

``StayModel`` wires the operators together the way every measure reads them:
raw log -> visits -> anchors -> registry match -> unit pick -> per-visit
sites -> stays.  Each property is a DataFrame built on first access.  The log
is scanned once: the small table of what it says about each visit is stored in
the session's checkpoint folder, and all later steps read it there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edflow.config import CODES, ZONE, EventCodes
from edflow.operators import identity, logparse, normalize, stays
from edflow.plans.workspace import stored
from edflow.sources.tables import read_input

INPUT_TABLES = ("raw_log", "registry", "units", "boxes", "staff_roles")


def load_inputs(spark: SparkSession, root: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    """Read the input tables stored as ``<root>/<name>.parquet``."""
    return {n: read_input(spark, root, n) for n in names}


@dataclass
class StayModel:
    """Operators of the stay model over given inputs (events may be pre-parsed).

    ``gathers`` names the attributes of :func:`edflow.operators.stays.attribute_specs` that are read from the log.
    ``unit_strategy`` is one of :func:`edflow.operators.identity.pick_unit`, or None to keep every unit of a visit.
    """

    registry: DataFrame
    units: DataFrame
    raw_log: DataFrame | None = None
    parsed_events: DataFrame | None = None
    boxes: DataFrame | None = None
    staff_roles: DataFrame | None = None
    codes: EventCodes = CODES
    zone: str = ZONE
    unit_strategy: str | None = "SAU"
    gathers: tuple[str, ...] = ()

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, *more: str, **kw) -> StayModel:
        """Model over the log, registry and units under ``root``, and those of boxes and staff_roles named in ``more``."""
        return cls(**load_inputs(spark, root, ("raw_log", "registry", "units", *more)), **kw)

    @cached_property
    def events(self) -> DataFrame:
        if self.parsed_events is not None:
            return self.parsed_events
        return logparse.log_events(self.raw_log)

    def events_for(self, codes, distinct: bool = True) -> DataFrame:
        """Events of the given codes only.

        Measures made of minima, maxima and flags pass ``distinct=False``: repeated rows can't change them, so the
        log text needn't be shuffled to drop these.

        From a raw log the filter is applied on the raw lines before the
        deduplication shuffle; from a stored event table it reaches the
        Parquet scan as a pushed filter.
        """
        if self.parsed_events is not None:
            return self.parsed_events.where(F.col("code").isin(*sorted(set(codes))))
        return logparse.log_events(self.raw_log, codes, distinct)

    @cached_property
    def clean_units(self) -> DataFrame:
        return normalize.clean_units(self.units)

    @cached_property
    def clean_boxes(self) -> DataFrame:
        return normalize.clean_boxes(self.boxes)

    @cached_property
    def visits(self) -> DataFrame:
        """What the log says about each visit: the stored table of :func:`edflow.operators.stays.visit_parts`."""
        events = self.events_for(stays.codes_read(self.gathers, self.codes), distinct=False)
        return stored(stays.visit_parts(events, self.gathers, self.codes), "visits")

    @cached_property
    def anchors(self) -> DataFrame:
        return identity.visit_anchors(self.visits)

    @cached_property
    def matches(self) -> DataFrame:
        return identity.match_stays(self.anchors, self.registry)

    @cached_property
    def unit_candidates(self) -> DataFrame:
        return identity.unit_candidates(self.visits, self.matches, self.clean_units)

    @cached_property
    def picks(self) -> DataFrame:
        return identity.pick_unit(self.unit_candidates)

    @cached_property
    def sites(self) -> DataFrame:
        if self.unit_strategy is None:
            return identity.visit_sites(self.matches, self.unit_candidates)
        return identity.visit_sites(self.matches, identity.pick_unit(self.unit_candidates, (self.unit_strategy,)))

    @cached_property
    def with_stay_id(self) -> DataFrame:
        return identity.attach_stay_id(self.events, self.matches)

    @cached_property
    def enriched(self) -> DataFrame:
        return identity.attach_units(self.events, self.sites)

    @cached_property
    def stays(self) -> DataFrame:
        return stays.stays_of_parts(self.visits, self.sites, self.codes, self.zone)

    @cached_property
    def stays_of_all_sites(self) -> DataFrame:
        """The stay table with one row per stay id, whatever sites its visits have; ``site`` is null."""
        links = identity.visit_links(self.matches).withColumn("site", F.lit(None).cast("string"))
        return stays.stays_of_parts(self.visits, links, self.codes, self.zone)

    @cached_property
    def attributes(self) -> DataFrame:
        """The gathered attributes per (site, stay_id)."""
        return stays.stay_attributes(self.visits, self.sites, self.gathers, self.codes)

    def enriched_for(self, codes) -> DataFrame:
        """Enriched log rows of the given codes only."""
        return identity.attach_units(self.events_for(codes), self.sites)
