"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``most`` copies. Of all rates that give a source
its target number of words, the balanced ones stay closest to one copy each, in relative
entropy. They have the form ``most / (1 + exp(-tilt * size / mean size))``, with one tilt
per source. Newton's method finds the tilts on the convex dual problem: each iteration is
one aggregation over a histogram of document sizes, for all sources at once.

Rates are then rounded to copies by a hash of the document id. Which fractions round up
is settled by one threshold per source, so that its words come out within about half a
typical document of the target, and a rerun takes the same copies.

Everything is DataFrame operations. Documents are read for their size, and only one row
per source goes back to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from brickyard.llm.columns import keep_columns
from brickyard.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 12
ROUNDING_BINS, ROUNDING_STEPS = 1024, 3

_PARAMETERS = ["source", "source_size", "mean_size", "target", "tilt", "settled", "threshold"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn. Together they get
    ``share`` of all words. No source gets over ``most`` times its words; what others
    leave is shared by weight. Only this summary, a row per source, meets in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # With the first i caps reached, the rest share what is left; the true level is the highest.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    total = share * F.sum("source_size").over(all_rows)
    left = total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(all_rows)
    return (weighed.withColumn("level", left / sharing)
            .withColumn("target", F.least("cap", F.greatest(F.col("weight") * level, F.lit(0.0))))
            .drop("weight", "cap", "level"))


def _rate(size: Column, most: float) -> Column:
    """Copies of a document before rounding; a null tilt means that all copies are taken."""
    tilted = most / (1 + F.exp(-F.col("tilt") * size / F.col("mean_size")))
    return F.when(F.col("tilt").isNull(), F.lit(most)).otherwise(tilted)


def _balance(histogram: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Find each source's tilt; ``low`` and ``high`` bracket it, should a step overshoot."""
    share = F.col("target") / (most * F.col("source_size"))
    known = ["source", "source_size", "mean_size", "target"]
    state = (targets.withColumn("full", (F.col("source_size") == 0) | (share > 1 - 1e-9))
             .withColumn("tilt", F.when(F.col("full"), None).otherwise(F.log(share / (1 - share))))
             .withColumn("low", F.lit(-1e9)).withColumn("high", F.lit(1e9)).drop("full"))
    size = F.col("size")
    for _ in range(NEWTON_STEPS):
        rate = _rate(size, most)
        words = F.sum(F.col("n") * size * rate)
        slope = F.sum(F.col("n") * size * size / F.col("mean_size") * rate * (1 - rate / most))
        step = (histogram.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                .groupBy(*known, "tilt", "low", "high").agg((words - F.col("target")).alias("over"), slope.alias("slope")))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        moved = F.col("tilt") - F.col("over") / F.col("slope")
        inside = (F.col("slope") > 0) & (moved > low) & (moved < high)
        # Without a usable slope, halve the bracket, or double away from its open end.
        halved = (F.when(high >= 1e9, 2 * F.abs("tilt") + 1).when(low <= -1e9, -2 * F.abs("tilt") - 1)
                  .otherwise((low + high) / 2))
        state = step.select(*known, F.when(inside, moved).otherwise(halved).alias("tilt"), low.alias("low"), high.alias("high"))
        state = state.withColumn("tilt", F.when(F.col("target") < most * F.col("source_size") * (1 - 1e-9), F.col("tilt")))
    return state.drop("low", "high")


def _round_up_at(size: Column, most: float) -> Column:
    """The threshold above which a document's rate rounds up, between -1 and 1.

    ``settled`` is null at first. In the second pass it holds the threshold of the first,
    which settles all documents over the mean size, so that only small ones still move.
    """
    rate = _rate(size, most)
    fraction = rate - F.floor(rate)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 40)) / float(1 << 40)
    at = chance - fraction
    large = F.when(at < F.col("settled"), F.lit(-1.0)).otherwise(F.lit(2.0))
    return (F.when(F.col("tilt").isNull(), F.lit(2.0))
            .when(F.col("settled").isNotNull() & (size > F.col("mean_size")), large).otherwise(at))


def _thresholds(sizes: DataFrame, balanced: DataFrame, most: float) -> DataFrame:
    """Per source the threshold at which its copies come closest to the target.

    Each step sums words per bin of the threshold's range and goes on inside one bin.
    """
    size = F.col("size")
    joined = sizes.join(balanced.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.floor(_rate(size, most)) * size
    known = _PARAMETERS[:-1]
    keyed = joined.select(*known, size, whole.alias("whole"), _round_up_at(size, most).alias("at")).checkpoint()
    base = keyed.groupBy(*known).agg(
        F.sum(F.col("whole") + F.when(F.col("at") <= -1, size).otherwise(0)).cast("double").alias("taken"))
    state = base.withColumn("threshold", F.lit(-1.0))
    width = 2.0
    for _ in range(ROUNDING_STEPS):
        width /= ROUNDING_BINS
        within = F.floor((F.col("at") - F.col("threshold")) / width)
        bins = (keyed.select("source", "size", "at")
                .join(state.select(F.col("source").alias("of"), "threshold"), F.col("source").eqNullSafe(F.col("of")))
                .where((F.col("at") > -1) & (F.col("at") < 1))
                .withColumn("bin", within).where(F.col("bin").between(0, ROUNDING_BINS - 1))
                .groupBy("source", "bin").agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        joined = (bins.withColumn("sum", running).withColumnRenamed("source", "of")
                  .join(state, F.col("source").eqNullSafe(F.col("of")), "right"))
        fits = F.col("taken") + F.col("sum") <= F.col("target")
        state = (joined.groupBy(*known, "taken", "threshold")
                 .agg(F.max(F.when(fits, F.col("bin") + 1)).alias("passed"), F.max(F.when(fits, F.col("sum"))).alias("more"),
                      F.min(F.when(~fits, F.col("bin"))).alias("next"), F.min(F.when(~fits, F.col("sum"))).alias("beyond"))
                 .select(*known, (F.col("taken") + F.coalesce("more", F.lit(0))).alias("taken"),
                         (F.col("threshold") + width * F.coalesce("next", "passed", F.lit(0))).alias("threshold"),
                         (F.col("taken") + F.col("beyond")).alias("beyond")))
        last = state
        state = state.drop("beyond")
    over = F.col("beyond") - F.col("target") < F.col("target") - F.col("taken")
    return last.withColumn("threshold", F.col("threshold") + F.when(over, F.lit(width)).otherwise(0.0)).select(*_PARAMETERS)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: int = 2) -> DataFrame:
    """Say how many copies of each document a mix of sources takes.

    Returns all columns of ``documents`` and ``size`` (words), ``source_size``,
    ``target`` (words of the source in the mix), ``copies`` (0 to ``most``) and ``taken``
    (words, repeats counted); input columns of those names are replaced. A null source is
    a source. Null and empty texts have size 0, and count one copy where their source has
    a tilt. Repeated rows get equal copies. An empty table gives an empty table.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.drop("size", "source_size", "target", "copies", "taken", "mean_size", "tilt",
                               "settled", "threshold")
    sized = documents.withColumn("size", word_count(F.col("text")))
    sizes = sized.select("doc_id", "source", "size").checkpoint()
    histogram = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sources = histogram.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.greatest(F.sum(F.col("n") * F.col("size")) / F.sum("n"), F.lit(1e-9)).alias("mean_size"))
    balanced = (_balance(histogram, source_targets(sources, weights, share, most), most)
                .withColumn("settled", F.lit(None).cast("double")).checkpoint())
    coarse = _thresholds(sizes, balanced, most).withColumn("settled", F.col("threshold")).drop("threshold")
    settings = _thresholds(sizes, coarse, most).checkpoint()
    size = F.col("size")
    copies = F.floor(_rate(size, most)) + (_round_up_at(size, most) < F.col("threshold")).cast("long")
    mixed = sized.join(settings.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return (mixed.withColumn("copies", copies.cast("int")).withColumn("taken", F.col("copies") * size)
            .select(*documents.columns, "size", "source_size", "target", "copies", "taken"))


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it, with its columns as they are."""
    def repeat(rows: DataFrame) -> DataFrame:
        mixed = mix_sources(rows, **options).where("copies > 0")
        return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))

    return keep_columns(documents, repeat, used=("doc_id", "source", "text"))
