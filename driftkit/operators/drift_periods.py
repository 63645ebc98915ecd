"""When the files of one library had different versions, from all version reports over time.

A file keeps a reported version until its next report.  Only changes matter:
each adds the file to one version and takes it from another.  Summed per
library, version and moment, they tell when a version appears on the first file
and leaves the last one; summed again per library, how many versions it has.

Periods of drift are numbered in order of time.  A version held from one moment
to another belongs to the periods that begin before its end and end after its
beginning.  Those have consecutive numbers, read off the running counts of
periods begun and ended at both moments, so no join on ranges of time is needed.

Running totals split the history of a library that is on every host over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftkit.operators.ordering import previous_values, running_totals
from driftkit.sources.store import ensure_checkpoint_dir


def _changes(reports: DataFrame) -> DataFrame:
    """(file_name, version, at, files): how many more or fewer files have the version from then on."""
    file = ["host", "directory", "file_name"]
    read = reports.where(~F.col("failed") & F.lower("file_name").endswith(".dll"))
    states = read.groupBy(*[F.lower(c).alias(c) for c in file], F.col("reported_at").alias("at")).agg(
        F.max(F.coalesce("file_version", F.lit(""))).alias("version")
    )
    changed = previous_values(states, file, "at", "version").where("not has_previous or version <> previous")
    gained = changed.select("file_name", "version", "at", F.lit(1).alias("files"))
    lost = changed.where("has_previous").select("file_name", F.col("previous").alias("version"), "at", F.lit(-1).alias("files"))
    return gained.unionByName(lost).groupBy("file_name", "version", "at").agg(F.sum("files").alias("files")).where("files <> 0")


def drift_periods(reports: DataFrame) -> DataFrame:
    """(file_name, started_at, ended_at, versions) of each unbroken time in which a library had several versions.

    Host, folder and file name tell files apart, ignoring case.  Failed reports
    don't count, and of several reports of a file at one time the greatest
    version does.  A NULL version counts as ``''``.  ``ended_at`` is NULL while
    the drift lasts.  ``versions`` are all that the files had during it, sorted.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    held = running_totals(_changes(reports).checkpoint(), ["file_name", "version"], "at", ["files"])
    appears = (F.col("files_total") > 0).cast("int") - (F.col("files_total") > F.col("files")).cast("int")
    versions = held.select("file_name", "version", "at", appears.alias("appears")).where("appears <> 0").checkpoint()

    counts = running_totals(
        versions.groupBy("file_name", "at").agg(F.sum("appears").alias("more")), ["file_name"], "at", ["more"]
    )
    drifts, drifted = F.col("more_total") > 1, F.col("more_total") - F.col("more") > 1
    turns = counts.select(
        "file_name", "at", (drifts & ~drifted).cast("int").alias("begun"), (drifted & ~drifts).cast("int").alias("ended")
    )
    moments = running_totals(turns.checkpoint(), ["file_name"], "at", ["begun", "ended"]).checkpoint()
    periods = moments.where("begun + ended > 0").groupBy("file_name", F.col("begun_total").alias("period")).agg(
        F.min(F.when(F.col("begun") == 1, F.col("at"))).alias("started_at"),
        F.min(F.when(F.col("ended") == 1, F.col("at"))).alias("ended_at"),
    )

    stays = running_totals(
        versions.withColumn("stay", (F.col("appears") == 1).cast("int")), ["file_name", "version"], "at", ["stay"]
    )
    spans = stays.join(moments, ["file_name", "at"]).groupBy("file_name", "version", "stay_total").agg(
        F.max(F.when(F.col("appears") == 1, F.col("ended_total") + 1)).alias("first"),
        F.max(F.when(F.col("appears") == -1, F.col("begun_total") - F.col("begun"))).alias("last"),
    )
    n_periods = periods.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    named = (
        spans.join(n_periods, "file_name")
        .withColumn("last", F.coalesce("last", "n"))
        .where("first <= last")
        .select("file_name", "version", F.explode(F.sequence("first", "last")).alias("period"))
        .groupBy("file_name", "period")
        .agg(F.array_sort(F.collect_set("version")).alias("versions"))
    )
    return periods.join(named, ["file_name", "period"]).select("file_name", "started_at", "ended_at", "versions")
