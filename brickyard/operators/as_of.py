"""Look up what was known about a key at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def look_up_as_of(asked: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, columns: list[str]) -> DataFrame:
    """Add to each row of ``asked`` the ``columns`` of its key's version in force at ``at``.

    That is the latest version that began by then, or the earliest if none had. Of
    versions that began together the largest counts. ``was_known`` tells whether one had
    begun; it is false, and the columns are NULL, for a key without versions.

    The asking rows pass through their key's window and need no join afterwards. So where
    many rows ask about one key and time, look up the distinct ones and join the answers.
    """
    version = F.struct(F.col(valid_from).alias("began"), *columns)
    known = (versions.where(F.col(key).isNotNull())
             .select(key, F.col(valid_from).alias("__at"), version.alias("__version"), F.lit(False).alias("__asking")))
    asking = asked.withColumns({"__at": F.col(at), "__asking": F.lit(True)})
    # Versions come first among equal times, so that one counts from its own start.
    so_far = Window.partitionBy(key).orderBy("__at", "__asking", "__version").rowsBetween(Window.unboundedPreceding, 0)
    found = (asking.unionByName(known, allowMissingColumns=True)
             .withColumns({"__latest": F.last("__version", ignorenulls=True).over(so_far),
                           "__earliest": F.min("__version").over(Window.partitionBy(key))}).where("__asking"))
    in_force = F.when(F.col(at).isNotNull(), F.coalesce("__latest", "__earliest"))
    return (found.withColumn("__in_force", in_force)
            .select(*asked.columns, *[F.col(f"__in_force.{c}").alias(c) for c in columns],
                    (F.col(at).isNotNull() & F.col("__latest").isNotNull()).alias("was_known")))
