"""Live board of the patients still in the department, kept up to date by the log stream.

A micro-batch changes the stays of the patients it mentions, and only these are worked out again, from the stored
visits (:mod:`edflow.streaming.visit_state`).  Registry errors can tie patients together: a row may carry another
patient's visit key, or one stay id may stand in rows of two patients.  Such patients form a family that is always
worked out as a whole, so the board equals the one made from the whole log at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edflow.functions.text import before_first, pad9, strip_whitespace
from edflow.operators import identity, logparse, normalize
from edflow.operators.stays import codes_read, merged_parts, stay_attributes
from edflow.plans import schemas
from edflow.plans.warehouse import Warehouse
from edflow.plans.workspace import stored
from edflow.sources.tables import path_exists, replace_partitions, write_partitions
from edflow.streaming.visit_state import GATHERED, VisitState

SHOWN = ("arrived_at", "triaged_at", "physician_at", "left_at", "last_location")
BOARD = schemas._schema(
    "site string, stay_id string, arrived_at timestamp_ntz, waits_triage boolean, waits_physician boolean, "
    "box string, located_at timestamp_ntz, family string, epoch bigint"
)


def _patient(key: str):
    """Padded patient number that a visit key starts with."""
    return pad9(before_first(strip_whitespace(key), "-"))


def patient_families(registry: DataFrame) -> DataFrame:
    """Patients tied together by registry rows: (patient, family), the family being the least patient number in it.

    Patients tied to nobody are not listed.  Ties are errors in the registry, so the table is small next to it.
    """
    rows = registry.select(pad9(strip_whitespace("patient_id")).alias("a"), _patient("visit_key").alias("b"), "stay_id")
    by_stay = rows.where("a is not null").groupBy("stay_id").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    ties = rows.select("a", "b").union(rows.select("a", "stay_id").join(by_stay, "stay_id").select("a", "b")).where("a <> b")
    ties = stored(ties.union(ties.select("b", "a")).distinct(), "patient-ties")
    now = stored(ties.groupBy("a").agg(F.least("a", F.min("b")).alias("family")), "families")
    while True:
        near = ties.join(now.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("family").alias("near"))
        new = stored(now.join(near, "a").select("a", F.least("family", "near").alias("family"), (F.col("near") < F.col("family")).alias("moved")), "families")
        now = new.drop("moved")
        if new.where("moved").isEmpty():
            return now.withColumnRenamed("a", "patient")


class PatientBoard:
    """``foreachBatch`` handler that keeps the board under ``wh`` for a registry and units read whole."""

    def __init__(self, wh: Warehouse, registry: DataFrame, units: DataFrame):
        self.wh = wh
        self.units = normalize.clean_units(units)
        self.families = patient_families(registry)
        self.registry = stored(self._with_family(registry, pad9(strip_whitespace("patient_id"))), "registry-families")
        self.state = VisitState(wh.staging("board-visits"))

    def _with_family(self, rows: DataFrame, patient) -> DataFrame:
        named = rows.withColumn("patient", patient).join(self.families, "patient", "left")
        return named.withColumn("family", F.coalesce("family", "patient")).drop("patient")

    def _last_epoch(self, spark: SparkSession, before: int | None = None) -> int | None:
        if not path_exists(spark, self.wh.report("board_updates")):
            return None
        done = spark.read.parquet(self.wh.report("board_updates"))
        done = done if before is None else done.where(F.col("epoch") < before)
        return done.agg(F.max("epoch")).first()[0]

    def _version(self, spark: SparkSession, epoch: int) -> DataFrame:
        return spark.read.schema(BOARD).parquet(self.wh.staging("board")).where(F.col("epoch") == epoch)

    def open_stays(self, touched: DataFrame) -> DataFrame:
        """Board rows of the families in ``touched``, from all that the log has said about them."""
        spark = touched.sparkSession
        known = self._with_family(self.state.visits(spark), _patient("visit_key")).join(touched, "family", "left_semi")
        visits = stored(merged_parts(known, GATHERED), "touched-visits")
        registry = self.registry.join(touched, "family", "left_semi")
        matches = identity.match_stays(identity.visit_anchors(visits), registry)
        units = identity.pick_unit(identity.unit_candidates(visits, matches, self.units), ("SAU",))
        found = stay_attributes(visits, identity.visit_sites(matches, units), SHOWN).where("left_at is null")
        families = registry.where("family is not null").select("stay_id", "family").distinct()
        return found.join(families, "stay_id").select(
            "site", "stay_id", "arrived_at", F.col("triaged_at").isNull().alias("waits_triage"), F.col("physician_at").isNull().alias("waits_physician"),
            F.col("last_location.v").alias("box"), F.col("last_location.at").alias("located_at"), "family",
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Update the board; a replayed micro-batch starts again from the version before it."""
        spark = batch.sparkSession
        new = self.state.record(logparse.log_events(batch, codes_read(GATHERED), distinct=False), batch_id)
        touched = stored(self._with_family(new, _patient("visit_key")).select("family").distinct(), "touched-families")
        board = self.open_stays(touched)
        before = self._last_epoch(spark, before=batch_id)
        if before is not None:
            board = self._version(spark, before).drop("epoch").join(touched, "family", "left_anti").select(*board.columns).union(board)
        replace_partitions(board.withColumn("epoch", F.lit(int(batch_id)).cast("long")), self.wh.staging("board"), "epoch", [batch_id])
        done = spark.createDataFrame([(True, int(batch_id))], "done boolean, epoch bigint")
        write_partitions(done, self.wh.report("board_updates"), "epoch")

    def read(self, spark: SparkSession) -> DataFrame:
        """The board after the last finished micro-batch."""
        last = self._last_epoch(spark)
        rows = spark.createDataFrame([], BOARD) if last is None else self._version(spark, last)
        return rows.drop("family", "epoch")
