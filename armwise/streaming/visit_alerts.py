"""Safety monitoring of the visit stream: alerts when a subject's score has risen too far above baseline.

Visits land as Parquet files.  A stateful aggregation keeps each subject's latest visit per scheduled time, and gives
out the subjects that a batch has changed.  Per changed subject one row goes to the log under `target`: its alerts as
they stand now.  A row without alerts withdraws the earlier ones, so a re-entered visit can add, change or refute an
alert, and a late baseline counts for the visits before it.

The state holds a few visits per subject, whatever the number of rows, and lies in the stream's checkpoint.  The log is
only appended to.  A batch that is replayed after a failure appends the same rows with the same batch number again,
which changes nothing for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armwise.operators.cohort import cohort_by_label, schedule

VISITS_SCHEMA = (
    "visit_id bigint, subject_id bigint, event_name string, recorded_at timestamp, stai_state double, stai_trait double, "
    "promis_anxiety double, pss_total double, panas_positive double, panas_negative double, maas_mean double")
#: A rise of so many points above baseline is an alert.
RISE = 7.0


def subject_alerts(visits: DataFrame, rosters: DataFrame, visit_schedule: DataFrame, score: str = "stai_state",
                   rise: float = RISE) -> DataFrame:
    """Per subject with scheduled visits: arm and the alerts of its latest visits, possibly none.

    Works on a table as on a stream.  Only subjects with one arm count, and events named exactly as scheduled.  Of
    several visits at one time the latest recorded counts, ties to the larger visit_id.
    """
    planned = schedule(visit_schedule)
    times = sorted(r["time"] for r in planned.select("time").distinct().collect())  # the study's few visits
    known = visits.join(cohort_by_label(rosters), "subject_id").join(F.broadcast(planned), ["arm_label", "event_name"])
    # The order of the fields is the order of visits, so the greatest is the latest.
    visit = F.struct("recorded_at", "visit_id", F.col(score).cast("double").alias("value"))
    latest = known.groupBy("subject_id", "arm").agg(*(
        F.max(F.when(F.col("time") == t, visit)).alias(f"at_{i}") for i, t in enumerate(times)))
    baseline = F.col(f"at_{times.index(0.0)}.value")
    later = [F.struct(F.lit(t).alias("time"), F.col(f"at_{i}.visit_id").alias("visit_id"),
                      F.col(f"at_{i}.recorded_at").alias("recorded_at"), baseline.alias("baseline"),
                      F.col(f"at_{i}.value").alias("value")) for i, t in enumerate(times) if t > 0]
    return latest.select("subject_id", "arm", F.filter(
        F.array(*later), lambda v: F.coalesce(v["value"] - v["baseline"] >= rise, F.lit(False))).alias("alerts"))


def start_visit_alerts(spark: SparkSession, landing: str, rosters: DataFrame, visit_schedule: DataFrame, target: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start monitoring the visits that land in `landing`; the log and the checkpoint lie under `target`.

    Restarted with the same target, it resumes after the last committed batch.  With `available_now` it stops once it
    has read what is in the folder.
    """
    reader = spark.readStream.schema(VISITS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changed = subject_alerts(reader.parquet(landing), rosters, visit_schedule)

    def log(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(f"{target}/log")

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", f"{target}/checkpoint").foreachBatch(log)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand: one row per subject and time."""
    last = spark.read.parquet(f"{target}/log").groupBy("subject_id", "arm").agg(F.max_by("alerts", "batch").alias("alerts"))
    return last.select("subject_id", "arm", F.explode("alerts").alias("a")).select(
        "subject_id", "a.time", "arm", "a.visit_id", "a.recorded_at", "a.baseline", "a.value",
        (F.col("a.value") - F.col("a.baseline")).alias("rise"))
