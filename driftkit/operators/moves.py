"""In which order to change IDs one by one, so that none lands on an ID still in use.

Each move leads to the move that must come before it: the one that frees the
ID it wants.  Following these links one at a time would take as many rounds as
the longest chain is long.  Here every round joins each move with the one its
link has reached and takes over that one's link, so links double in length and
a chain of a million moves takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftkit.sources.store import ensure_checkpoint_dir


def _followed(moves: DataFrame) -> DataFrame:
    """What lies on the way from each move (old_id, next, blocked), itself included.

    Adds ``steps``, the number of moves until the way ends, ``least``, their
    smallest old_id, and ``endless``, if it leads into a cycle.  ``blocked``
    becomes true if any move on the way is.
    """
    ensure_checkpoint_dir(moves.sparkSession)
    reached = moves.select("old_id", "next", "blocked", F.lit(1).cast("long").alias("steps"), F.col("old_id").alias("least")).checkpoint()
    before = None
    while True:
        state = reached.agg(
            F.count("next"), F.count_if("blocked"), F.sum(F.when(F.col("next").isNotNull(), F.col("least").cast("decimal(38,0)")))
        ).first()
        if state[0] == 0 or state == before:
            return reached.select("old_id", "blocked", "steps", "least", F.col("next").isNotNull().alias("endless"))
        before = state
        on = reached.select(F.col("old_id").alias("next"), *(F.col(c).alias(f"{c}_2") for c in ("next", "blocked", "steps", "least")))
        reached = reached.join(on, "next", "left").select(
            "old_id",
            F.col("next_2").alias("next"),
            (F.col("blocked") | F.coalesce("blocked_2", F.lit(False))).alias("blocked"),
            (F.col("steps") + F.coalesce("steps_2", F.lit(0))).alias("steps"),
            F.least("least", "least_2").alias("least"),
        ).checkpoint()


def order_moves(moves: DataFrame, staying: DataFrame) -> DataFrame:
    """(old_id, new_id, status, cycle_id, position) of each move (old_id, new_id).

    ``staying`` (id) are the IDs in use that don't move.  A move is ``blocked``
    if its new ID stays in use, is wanted by another move too, or would be freed
    only by a blocked move.  The others can be made by ascending ``position``.
    Of a ``cycle``, the table whose ID is ``cycle_id``, the smallest, must first
    be parked at an unused ID; its own move is the last one.
    """
    taken = staying.select(F.col("id").alias("new_id")).distinct().withColumn("stays", F.lit(True))
    wanted = moves.groupBy("new_id").agg((F.count("*") > 1).alias("shared"))
    known = moves.select(F.col("old_id").alias("next"))
    links = (
        moves.join(taken, "new_id", "left")
        .join(wanted, "new_id")
        .join(known, F.col("new_id") == F.col("next"), "left")
        .select("old_id", "new_id", "next", (F.col("shared") | F.col("stays").isNotNull()).alias("blocked"))
    )
    ensure_checkpoint_dir(moves.sparkSession)
    links = links.checkpoint()
    ways = _followed(links).select("old_id", F.col("blocked").alias("stuck"), F.when(F.col("endless"), F.col("least")).alias("cycle_id"))
    free = links.join(ways, "old_id").withColumn("cycle_id", F.when(~F.col("stuck"), F.col("cycle_id")))
    opened = free.filter("not stuck").withColumn("next", F.when(~F.col("new_id").eqNullSafe(F.col("cycle_id")), F.col("next")))
    return free.join(_followed(opened).select("old_id", "steps"), "old_id", "left").select(
        "old_id",
        "new_id",
        F.when(F.col("stuck"), "blocked").when(F.col("cycle_id").isNotNull(), "cycle").otherwise("chain").alias("status"),
        "cycle_id",
        F.col("steps").alias("position"),
    )
