"""Tracks: each vessel's reports in order of time.

One vessel id may send a large share of all reports, so no operator sorts a
whole vessel in one task.  Reports are taken by vessel and stretch of time
(``part_ms``); only what borders on the next stretch goes on to a second step,
which sees a few rows for each stretch.  Reports of a vessel are ordered by
timestamp, then longitude, then latitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geo import great_circle_km

#: Length of the stretches, and of the silence that ends a trip.
PART_MS = 3_600_000
MAX_GAP_MS = 21_600_000
#: Fastest plausible move, in knots, and km of a nautical mile.
MAX_SPEED_KNOTS = 15.0
NAUTICAL_MILE_KM = 1.852
MS_PER_HOUR = 3_600_000

PLACE = ["timestamp", "lon", "lat"]


def _distance(start: str, end: str = "") -> Column:
    return great_circle_km(F.col(f"{start}lon"), F.col(f"{start}lat"), F.col(f"{end}lon"), F.col(f"{end}lat"))


def _stretches(clean: DataFrame, part_ms: int) -> DataFrame:
    """Add ``_part``; reports that have it stay as they are, and need no second shuffle."""
    return clean if "_part" in clean.columns else clean.withColumn("_part", F.expr(f"timestamp div {int(part_ms)}"))


def with_previous(clean: DataFrame, part_ms: int = PART_MS) -> DataFrame:
    """Add ``previous_timestamp``, ``previous_lon`` and ``previous_lat``: the vessel's report before.

    They are null for a vessel's first report.
    """
    stretch = Window.partitionBy("vessel_id", "_part").orderBy(*PLACE)
    vessel = Window.partitionBy("vessel_id").orderBy(*PLACE, F.col("_first").desc())
    marked = _stretches(clean, part_ms).withColumns(
        {f"previous_{c}": F.lag(c).over(stretch) for c in PLACE}
        | {"_first": F.lag("timestamp").over(stretch).isNull(), "_last": F.lead("timestamp").over(stretch).isNull()}
    )
    borders = marked.filter("_first OR _last").withColumns({f"previous_{c}": F.lag(c).over(vessel) for c in PLACE})
    return marked.filter("NOT _first").unionByName(borders.filter("_first")).drop("_part", "_first", "_last")


def vessel_trips(clean: DataFrame, max_gap_ms: int = MAX_GAP_MS, part_ms: int = PART_MS) -> DataFrame:
    """Split every vessel's track where it is silent for more than ``max_gap_ms``.

    One row per trip: ``vessel_id``, ``start_ts`` and ``end_ts``, number of
    ``reports``, ``distance_km`` between successive reports, and ``speed_max``,
    the greatest speed reported (null if none).  A single report is a trip, too.
    """
    stretch = Window.partitionBy("vessel_id", "_part").orderBy(*PLACE)
    reports = _stretches(clean.select("vessel_id", *PLACE, "speed"), part_ms)
    reports = reports.withColumns({f"from_{c}": F.lag(c).over(stretch) for c in PLACE})
    starts = F.coalesce(F.col("timestamp") - F.col("from_timestamp") > max_gap_ms, F.lit(True))
    reports = reports.withColumn("starts", starts)
    reports = reports.withColumns(
        {
            "piece": F.sum(F.col("starts").cast("int")).over(stretch.rowsBetween(Window.unboundedPreceding, 0)),
            "ends": F.coalesce(F.lead("starts").over(stretch), F.lit(True)),
        }
    )
    # A piece has one report that starts it and one that ends it.
    pieces = reports.groupBy("vessel_id", "_part", "piece").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.when(~F.col("starts"), _distance("from_")).otherwise(0.0)).alias("distance_km"),
        F.max("speed").alias("speed_max"),
        *[F.max(F.when(F.col("starts"), F.col(c))).alias(f"first_{c}") for c in ("lon", "lat")],
        *[F.max(F.when(F.col("ends"), F.col(c))).alias(f"last_{c}") for c in ("lon", "lat")],
    )

    vessel = Window.partitionBy("vessel_id").orderBy("start_ts")
    pieces = pieces.withColumns({f"before_{c}": F.lag(f"last_{c}").over(vessel) for c in ("lon", "lat")})
    silence = F.col("start_ts") - F.lag("end_ts").over(vessel)
    pieces = pieces.withColumn("starts", F.coalesce(silence > max_gap_ms, F.lit(True)))
    so_far = vessel.rowsBetween(Window.unboundedPreceding, 0)
    return (
        pieces.withColumn("trip", F.sum(F.col("starts").cast("int")).over(so_far))
        .withColumn("step_km", F.when(F.col("starts"), 0.0).otherwise(_distance("before_", "first_")))
        .groupBy("vessel_id", "trip")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("reports").alias("reports"),
            F.sum(F.col("distance_km") + F.col("step_km")).alias("distance_km"),
            F.max("speed_max").alias("speed_max"),
        )
        .drop("trip")
    )


def implausible_moves(clean: DataFrame, max_speed: float = MAX_SPEED_KNOTS, part_ms: int = PART_MS) -> DataFrame:
    """Successive reports of a vessel too far apart for the time between them.

    ``speed_knots`` is the speed that the move would take, null if both reports
    have the same time; reported speeds play no part.  Shared ids, faked
    positions and faulty receivers show up here.
    """
    moved = (F.col("lon") != F.col("previous_lon")) | (F.col("lat") != F.col("previous_lat"))
    between = F.col("to_ts") - F.col("from_ts")
    names = {"timestamp": "ts", "lon": "lon", "lat": "lat"}
    return (
        with_previous(clean.select("vessel_id", *PLACE), part_ms)
        .filter(moved)
        .select(
            "vessel_id",
            *[F.col(f"previous_{c}").alias(f"from_{n}") for c, n in names.items()],
            *[F.col(c).alias(f"to_{n}") for c, n in names.items()],
        )
        .withColumn("distance_km", _distance("from_", "to_"))
        .withColumn(
            "speed_knots",
            F.when(between > 0, F.col("distance_km") / NAUTICAL_MILE_KM / (between / MS_PER_HOUR)),
        )
        .filter(F.col("speed_knots").isNull() | (F.col("speed_knots") > max_speed))
    )


def regular_tracks(clean: DataFrame, step_ms: int, max_gap_ms: int, part_ms: int = PART_MS) -> DataFrame:
    """Every vessel's position at whole multiples of ``step_ms``, interpolated between reports.

    A vessel has a row (``vessel_id``, ``instant``, ``lon``, ``lat``,
    ``reported``) where it reported at that instant, or where the reports around
    it are at most ``max_gap_ms`` apart.  Of several reports at one time the one
    with the greatest longitude counts, then latitude.  Longitudes change the
    shorter way round the globe and stay within -180 (included) and 180.
    """
    # The last of equal timestamps is the greatest, as reports are ordered.
    stretch = Window.partitionBy("vessel_id", "_part").orderBy(*PLACE)
    last = ~F.lead("timestamp").over(stretch).eqNullSafe(F.col("timestamp"))
    fixes = _stretches(clean.select("vessel_id", *PLACE), part_ms).withColumn("_fix", last).filter("_fix").drop("_fix")
    steps = with_previous(fixes, part_ms)
    up = F.expr(f"timestamp - pmod(timestamp, {int(step_ms)})")
    first = F.expr(f"previous_timestamp - pmod(previous_timestamp, {int(step_ms)}) + {int(step_ms)}")
    near = F.coalesce(F.col("timestamp") - F.col("previous_timestamp") <= max_gap_ms, F.lit(False))
    own = F.when(F.col("timestamp") == up, F.array(up)).otherwise(F.array().cast("array<bigint>"))
    instants = F.when(near & (first <= up), F.sequence(first, up, F.lit(int(step_ms)))).otherwise(own)
    # East is positive; half way round counts as east.
    turn = F.col("lon") - F.col("previous_lon")
    turn = F.when(turn <= -180, turn + 360).when(turn > 180, turn - 360).otherwise(turn)
    share = (F.col("instant") - F.col("previous_timestamp")) / (F.col("timestamp") - F.col("previous_timestamp"))
    east = F.col("previous_lon") + turn * share
    east = F.when(east >= 180, east - 360).when(east < -180, east + 360).otherwise(east)
    north = F.col("previous_lat") + (F.col("lat") - F.col("previous_lat")) * share
    reported = F.col("instant") == F.col("timestamp")
    return steps.withColumn("instant", F.explode(instants)).select(
        "vessel_id",
        "instant",
        F.when(reported, F.col("lon")).otherwise(east).alias("lon"),
        F.when(reported, F.col("lat")).otherwise(north).alias("lat"),
        reported.alias("reported"),
    )
