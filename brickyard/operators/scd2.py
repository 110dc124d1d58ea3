"""Type 2 slowly changing dimensions over closed day intervals.

A history row is a *version*: tracked values that held on every day from
``effective_start_date`` to ``effective_end_date`` (both inclusive), with 0/1 flags on
each key's first and last version.

Everything here is one idea, gaps and islands: turn inputs into day intervals, order
them per key, open a new version whenever the tracked values change (NULL equals only
NULL) or a day is missing, and number versions with a running sum. Merging a snapshot
into a history is the same step over the *current* version of each touched key plus
its new days; closed versions and untouched keys pass through without being shuffled
or sorted, so a daily load costs in proportion to the snapshot, not the history.

Windows are partitioned by key; a key holds at most one row per day, so no window
partition grows with the table. Joins by key shuffle both sides: a broadcast would gather a
column of keys in the driver at every run of a daily load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

START, END = "effective_start_date", "effective_end_date"
FIRST, LAST = "is_first", "is_last"
_SEED_FLAG = "__first_flag"


class ConflictingSnapshotError(ValueError):
    """Two different rows claim to describe the same key on the same day."""


def check_one_row_per_day(snapshots: DataFrame, keys: list[str], day_col: str) -> DataFrame:
    """Collapse exact repeats; raise if a key still has two rows on one day."""
    distinct = snapshots.distinct()
    clashes = distinct.groupBy(*keys, day_col).count().filter(F.col("count") > 1)
    sample = clashes.limit(1).collect()
    if sample:
        raise ConflictingSnapshotError(f"different rows for one key and day: {sample[0].asDict()}")
    return distinct


def validate_batch(snapshots: DataFrame, keys: list[str], day_col: str,
                   current_ends: DataFrame | None = None, end_col: str = "__current_end") -> tuple[DataFrame, bool]:
    """Collapse exact repeats, fail on a key with two rows for one day, and report news.

    One aggregation answers both questions: whether any key has two different rows
    on one day (raises :class:`ConflictingSnapshotError`) and whether any row lies
    after its key's current end in ``current_ends`` (or belongs to an unknown key).
    Returns the distinct rows and that second answer.
    """
    distinct = snapshots.distinct()
    per_day = distinct.groupBy(*keys, day_col).agg(F.count(F.lit(1)).alias("__n"))
    if current_ends is None:
        fresh = F.lit(True)
    else:
        per_day = per_day.join(current_ends.hint("shuffle_hash"), keys, "left")
        fresh = F.col(end_col).isNull() | (F.col(day_col) > F.col(end_col))
    where = F.struct(*[F.col(k) for k in keys], F.col(day_col))
    stats = per_day.agg(F.max("__n").alias("n"), F.max_by(where, F.col("__n")).alias("at"),
                        F.max(fresh.cast("int")).alias("fresh")).first()
    if stats is not None and stats["n"] is not None and stats["n"] > 1:
        raise ConflictingSnapshotError(f"different rows for one key and day: {stats['at'].asDict()}")
    return distinct, bool(stats is not None and stats["fresh"])


def compress_intervals(pieces: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Merge adjacent intervals with equal tracked values into versions and flag them.

    ``pieces`` has ``keys``, ``tracked``, ``effective_start_date``,
    ``effective_end_date`` and optionally ``__first_flag`` (the ``is_first`` of a
    carried-over current version). Pieces of one key must not overlap.
    """
    if _SEED_FLAG not in pieces.columns:
        pieces = pieces.withColumn(_SEED_FLAG, F.lit(None).cast("int"))
    w = Window.partitionBy(*keys).orderBy(START)
    values = F.struct(*[F.col(c) for c in tracked])
    prev_values = F.lag(values).over(w)
    prev_end = F.lag(END).over(w)
    opens = (prev_end.isNull() | ~values.eqNullSafe(prev_values)
             | (F.col(START) != F.date_add(prev_end, 1)))
    numbered = (pieces.withColumn("__opens", opens.cast("int"))
                .withColumn("__version", F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    versions = numbered.groupBy(*keys, "__version").agg(
        F.min(START).alias(START), F.max(END).alias(END),
        F.max(_SEED_FLAG).alias(_SEED_FLAG),
        *[F.first(c, ignorenulls=False).alias(c) for c in tracked])
    return flag_first_last(versions, keys).drop("__version")


def flag_first_last(versions: DataFrame, keys: list[str]) -> DataFrame:
    """0/1 flags on each key's earliest and latest version.

    The earliest version keeps a carried ``__first_flag`` when one is present (a key
    whose older versions are not part of ``versions``), else it is the first.
    """
    per_key = Window.partitionBy(*keys)
    earliest = F.col(START) == F.min(START).over(per_key)
    latest = F.col(START) == F.max(START).over(per_key)
    carried = F.col(_SEED_FLAG) if _SEED_FLAG in versions.columns else F.lit(None)
    out = versions.withColumn(FIRST, F.when(earliest, F.coalesce(carried, F.lit(1))).otherwise(0).cast("int"))
    out = out.withColumn(LAST, latest.cast("int"))
    return out.drop(_SEED_FLAG) if _SEED_FLAG in out.columns else out


def day_pieces(snapshots: DataFrame, day_col: str) -> DataFrame:
    """One-day intervals from dated snapshot rows."""
    return (snapshots.withColumn(START, F.col(day_col)).withColumn(END, F.col(day_col))
            .drop(day_col))


def build_history(snapshots: DataFrame, keys: list[str], tracked: list[str], day_col: str) -> DataFrame:
    """Fold dated snapshots (one row per key and day) into versions."""
    valid = check_one_row_per_day(snapshots.filter(F.col(day_col).isNotNull()), keys, day_col)
    out = compress_intervals(day_pieces(valid.select(*keys, *tracked, day_col), day_col), keys, tracked)
    return out.select(*keys, *tracked, START, END, FIRST, LAST)


def merge_snapshots(history: DataFrame, snapshots: DataFrame, keys: list[str], tracked: list[str],
                    day_col: str, validated: bool = False) -> DataFrame:
    """Merge dated snapshots (one or many days) into a history in one pass.

    Days on or before a key's current end are ignored, so replays change nothing. Keys
    absent from the snapshots keep their rows untouched (no closing row).
    ``validated`` skips the one-row-per-day check for batches already checked.
    """
    cols = [*keys, *tracked, START, END, FIRST, LAST]
    rows = snapshots.filter(F.col(day_col).isNotNull()).select(*keys, *tracked, day_col)
    valid = rows if validated else check_one_row_per_day(rows, keys, day_col)
    current = history.filter(F.col(LAST) == 1)
    ends = current.select(*keys, F.col(END).alias("__current_end"))
    fresh = (valid.join(ends.hint("shuffle_hash"), keys, "left")
             .filter(F.col("__current_end").isNull() | (F.col(day_col) > F.col("__current_end")))
             .drop("__current_end"))
    # One join tags every history row with whether its key has new days; the two
    # branches below read the same join, which Spark computes once (exchange reuse).
    touched = fresh.select(*keys).distinct().withColumn("__touched", F.lit(True))
    tagged = history.join(touched.hint("shuffle_hash"), keys, "left")
    passthrough = tagged.filter(F.col("__touched").isNull() | (F.col(LAST) == 0)).select(*cols)
    reopened = (tagged.filter(F.col("__touched").isNotNull() & (F.col(LAST) == 1))
                .select(*keys, *tracked, START, END, F.col(FIRST).alias(_SEED_FLAG)))
    pieces = reopened.unionByName(day_pieces(fresh, day_col).withColumn(_SEED_FLAG, F.lit(None).cast("int")))
    rebuilt = compress_intervals(pieces, keys, tracked).select(*cols)
    return passthrough.unionByName(rebuilt)


# ---------------------------------------------------------------- set-valued versions

SET_COL = "__members"


def member_sets(rows: DataFrame, keys: list[str], members: list[str], day_col: str) -> DataFrame:
    """One row per key and day holding that day's distinct members as a sorted array."""
    return rows.groupBy(*keys, day_col).agg(
        F.sort_array(F.collect_set(F.struct(*members))).alias(SET_COL))


def build_set_history(rows: DataFrame, keys: list[str], members: list[str], day_col: str) -> DataFrame:
    """Versions where a version is the whole set of member rows; one output row per member."""
    sets = member_sets(rows.filter(F.col(day_col).isNotNull()), keys, members, day_col)
    return _one_row_per_member(compress_intervals(day_pieces(sets, day_col), keys, [SET_COL]), keys, members)


def _one_row_per_member(versions: DataFrame, keys: list[str], members: list[str]) -> DataFrame:
    return (versions.select(*keys, F.explode(SET_COL).alias("__m"), START, END, FIRST, LAST)
            .select(*keys, *[F.col(f"__m.{m}").alias(m) for m in members], START, END, FIRST, LAST))


def merge_set_snapshots(history: DataFrame, rows: DataFrame, keys: list[str], members: list[str],
                        day_col: str) -> DataFrame:
    """Merge dated member rows into a history whose versions are whole sets.

    A set that equals the current one and follows it without a missing day extends it;
    any other set opens a version that holds all of its members. Closed versions are
    neither grouped nor compared. Days on or before a key's current end change nothing.
    """
    columns = [*keys, *members, START, END, FIRST, LAST]
    current = history.filter(F.col(LAST) == 1).groupBy(*keys, START, END, FIRST, LAST).agg(
        F.sort_array(F.collect_set(F.struct(*members))).alias(SET_COL))
    days = member_sets(rows.filter(F.col(day_col).isNotNull()), keys, members, day_col)
    merged = merge_snapshots(current, days, keys, [SET_COL], day_col, validated=True)
    return (history.filter(F.col(LAST) == 0).select(*columns)
            .unionByName(_one_row_per_member(merged, keys, members).select(*columns)))
