"""Aftershock sequences: events chained within 10 km and 24 hours of each other.

Two events are linked when their haversine distance is at most ``RADIUS_KM``
and their UTC times differ by at most ``WINDOW_S``; a sequence is a connected
component of those links.  The plan never pairs up the events of a dense
place and day:

1. Events are grouped by (grid cell, UTC day).  A cell is at most
   ``CELL_KM`` tall and wide, so two events of one group are within
   ``2 * CELL_KM`` and less than a day apart: every group is a clique and
   becomes one graph node, however many events a swarm puts into it.
2. Groups near each other meet in blocks of ``BLOCK_KM`` and ``BLOCK_DAYS``.
   The extent of their events decides most pairs: linked for sure, or out of
   reach.  Each group first keeps its link to the least group only; what these
   links leave apart is then joined by one link per pair of components.  So
   there are about as many links as groups, however densely those lie.
3. Pairs on the edge of the radius need a closer look only where step 2 left
   their groups in different components; in a swarm, it has already merged
   nearly everything.  One pair of events within reach links two groups, so both
   are split into ever smaller boxes of place and time: boxes too far apart are
   dropped, and few events are left to compare by the time boxes are small.  A
   dense ring at the radius costs about its own size.
4. The links to the least group form a forest, so :func:`forest_roots` merges them;
   all others go through :func:`connected_components`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_lake.functions.time import utc_text_to_seconds
from seismic_lake.operators.graph import connected_components, forest_roots
from seismic_lake.sources.tables import materialize

EARTH_RADIUS_KM = 6371.0
RADIUS_KM = 10.0
WINDOW_S = 24 * 3600

# Height and width of a grid cell: two points of one cell are within
# 2 * CELL_KM (along a meridian, then along a parallel), below the radius.
CELL_KM = 2.5
# Side and length of the blocks in which groups meet.  Larger blocks copy fewer
# groups over their borders, smaller ones compare fewer groups out of reach.
BLOCK_KM = 100.0
BLOCK_DAYS = 3
# Group pairs whose distance comes this close to the radius are checked event by
# event.  That absorbs the rounding of extents to floats, below a metre, and that
# a straight line is shorter than an arc.
_MARGIN_KM = 0.002

# Event pairs of two boxes that are compared rather than splitting the boxes
# further, how often boxes are halved at most (then a side is below a second and
# a millimetre), and what rounding may add to a distance.
_COMPARED = 256
_MAX_LEVEL = 20
_ROUNDING_KM = 1e-6

_CELL_LAT_DEG = math.degrees(CELL_KM / EARTH_RADIUS_KM)
_DAY_OFFSET = 1 << 19


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _band(lat: Column) -> Column:
    return F.floor(lat / F.lit(_CELL_LAT_DEG)).cast("int")


def _width_deg(band: Column) -> Column:
    """Longitude width of the cells of a latitude band (its widest parallel counts)."""
    near = F.least(F.abs(band), F.abs(band + 1)) * F.lit(_CELL_LAT_DEG)
    cos_max = F.greatest(F.cos(F.radians(F.least(near, F.lit(90.0)))), F.lit(1e-12))
    return F.least(F.lit(360.0), F.degrees(F.lit(CELL_KM / EARTH_RADIUS_KM) / cos_max))


def _cell(lon: Column, band: Column) -> Column:
    return F.floor(F.pmod(lon + F.lit(180.0), F.lit(360.0)) / _width_deg(band)).cast("int")


def _node(band: Column, cell: Column, day: Column) -> Column:
    return (((band.cast("long") + 4096) * 262144 + cell.cast("long")) * (1 << 20)
            + day.cast("long") + _DAY_OFFSET)


def _day(node: Column) -> Column:
    return node.bitwiseAND((1 << 20) - 1) - _DAY_OFFSET


def _block(x: Column, y: Column, z: Column, period: Column) -> Column:
    """One number per block: along each axis there are fewer than 1,024, and fewer than 2 ** 20 periods."""
    return (((x * 1024 + y) * 1024 + z) * (1 << 20) + period).alias("block")


def _points(latest: DataFrame) -> DataFrame:
    pts = (
        latest.select("net", "code", utc_text_to_seconds(F.col("time")).alias("t"),
                      F.col("geometry.latitude").cast("double").alias("lat"),
                      F.col("geometry.longitude").cast("double").alias("lon"))
        .where(F.col("t").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .withColumn("band", _band(F.col("lat")))
        .withColumn("cell", _cell(F.col("lon"), F.col("band")))
        .withColumn("day", F.floor(F.col("t") / WINDOW_S).cast("long"))
    )
    return pts.withColumn("node", _node(F.col("band"), F.col("cell"), F.col("day")))


def _groups(pts: DataFrame) -> DataFrame:
    """One row per group: the extent of its events in time and, in km from the Earth's centre, in space.

    Places are floats, as the extents are what is shuffled most.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    pts = pts.withColumns({"x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
                           "z": EARTH_RADIUS_KM * F.sin(lat)})
    extent = [f(F.col(c).cast("long" if c == "t" else "float")).alias(f"{c}{i}") for c in "xyzt" for i, f in enumerate((F.min, F.max))]
    return pts.groupBy("node").agg(*extent, F.count(F.lit(1)).alias("n"), F.min(F.concat("net", "code")).alias("first_id"))


def _group_pairs(groups: DataFrame, linked: bool) -> DataFrame:
    """Pairs of groups ``u`` and ``v`` of different components ``cu`` and ``cv``, each once.

    With ``linked``, those whose extents show that their events are linked,
    else those where only the events can tell.
    """
    columns = ["node", "component", *[f"{c}{i}" for c in "xyzt" for i in (0, 1)]]
    c = F.col
    # Every group is in the block of its least corner, and meets those of all blocks where a linked group can have its own.
    far = groups.select(_block(*[F.floor(c(f"{a}0") / BLOCK_KM) for a in "xyz"], F.floor(_day(c("node")) / BLOCK_DAYS)),
                        *[c(x).alias(f"b_{x}") for x in columns])
    near = groups.select(*columns)
    for a in "xyz":
        first, last = c(f"{a}0") - (RADIUS_KM + 2 * CELL_KM + _MARGIN_KM), c(f"{a}1") + (RADIUS_KM + _MARGIN_KM)
        near = near.withColumn(a, F.explode(F.sequence(F.floor(first / BLOCK_KM), F.floor(last / BLOCK_KM))))
    day = _day(c("node"))
    near = near.withColumn("period", F.explode(F.sequence(F.floor((day - 1) / BLOCK_DAYS), F.floor(day / BLOCK_DAYS))))
    near = near.select(_block(c("x"), c("y"), c("z"), c("period")), *columns)

    def squares(sides: list[Column]) -> Column:
        return sides[0] * sides[0] + sides[1] * sides[1] + sides[2] * sides[2]

    nearest = squares([F.greatest(F.lit(0.0), c(f"b_{a}0") - c(f"{a}1"), c(f"{a}0") - c(f"b_{a}1")) for a in "xyz"])
    farthest = squares([F.greatest(c(f"b_{a}1") - c(f"{a}0"), c(f"{a}1") - c(f"b_{a}0")) for a in "xyz"])
    sure = farthest <= (RADIUS_KM - _MARGIN_KM) ** 2
    b_day = _day(c("b_node"))
    once = (b_day < day) | ((b_day == day) & (c("b_node") < c("node")))
    return (near.join(far, "block")
            .where((c("component") != c("b_component")) & once & (c("t0") - c("b_t1") <= WINDOW_S) & (c("b_t0") - c("t1") <= WINDOW_S))
            .where(sure if linked else ~sure & (nearest <= (RADIUS_KM + _MARGIN_KM) ** 2))
            .select(c("node").alias("u"), c("b_node").alias("v"), c("component").alias("cu"), c("b_component").alias("cv")))


def _merged(groups: DataFrame, components: DataFrame) -> DataFrame:
    """The groups when each ``node`` of ``components``, one of their components, becomes part of ``component``."""
    merged = components.select(F.col("node").alias("component"), F.col("component").alias("into"))
    out = groups.join(merged, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")
    return materialize(out, "groups")


def _boxed(pts: DataFrame, level: int) -> DataFrame:
    """Events with the ``box`` of their group they lie in when each side is halved ``level`` times, and its ``parent``."""
    parts = float(1 << level)
    lon = F.pmod(F.col("lon") + F.lit(180.0), F.lit(360.0))
    width = _width_deg(F.col("band"))
    places = [(F.col("lat") / F.lit(_CELL_LAT_DEG) - F.col("band")), lon / width - F.col("cell"), F.col("t") / WINDOW_S - F.col("day")]
    halves = [F.least(F.greatest(F.floor(x * parts), F.lit(0)), F.lit((1 << level) - 1)) for x in places]

    def name(h: list[Column]) -> Column:
        return F.shiftleft(h[0], 42).bitwiseOR(F.shiftleft(h[1], 21)).bitwiseOR(h[2])

    return pts.select("node", "t", "lat", (lon - F.lit(180.0)).alias("lon"), name(halves).alias("box"),
                      name([F.shiftright(h, 1) for h in halves]).alias("parent"))


def _nearest_km() -> Column:
    """A lower bound on the distance between points of two boxes, ``lat0..lon1`` and ``b_lat0..b_lon1``."""
    c = F.col
    dlat = F.greatest(F.lit(0.0), c("b_lat0") - c("lat1"), c("lat0") - c("b_lat1"))
    lo, hi = c("b_lon0") - c("lon1"), c("b_lon1") - c("lon0")
    shift = F.lit(360.0) * F.round((lo + hi) / 2 / F.lit(360.0))
    lo, hi = lo - shift, hi - shift
    apart = ((lo > 0) | (hi < 0)) & (lo >= -180.0) & (hi <= 180.0)
    dlon = F.when(apart, F.least(F.abs(lo), F.abs(hi))).otherwise(F.lit(0.0))
    cos_min = F.cos(F.radians(F.least(F.lit(90.0), F.greatest(*[F.abs(c(x)) for x in ("lat0", "lat1", "b_lat0", "b_lat1")]))))
    h = F.pow(F.sin(F.radians(dlat) / 2), 2) + cos_min * cos_min * F.pow(F.sin(F.radians(dlon) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _in_reach(a: str, b: str) -> Column:
    """Whether two events, structs of ``t``, ``lat`` and ``lon``, are linked."""
    a, b = F.col(a), F.col(b)
    return (F.abs(a["t"] - b["t"]) <= WINDOW_S) & (haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= F.lit(RADIUS_KM))


def _edge_links(pts: DataFrame, open_pairs: DataFrame) -> DataFrame:
    """Pairs of components (``cu``, ``cv``) that two events of the groups ``u`` and ``v`` link.

    Each round halves the boxes of all open pairs on every side.  A pair of boxes
    is settled when one event of each is within reach, dropped when no two
    points of them can be, and compared event by event when few events are left.
    """
    # Groups as single boxes, without the events that repeat a place and time.
    pts = pts.join(open_pairs.select(F.col("u").alias("node")).union(open_pairs.select("v")).distinct(), "node", "left_semi")
    pts = materialize(pts.select("node", "band", "cell", "day", "t", "lat", "lon").distinct(), "edge_events")
    pairs = open_pairs.select("u", "v", "cu", "cv", F.lit(0).cast("long").alias("u_parent"), F.lit(0).cast("long").alias("v_parent"))
    links = None
    for level in range(_MAX_LEVEL + 1):
        events = _boxed(pts, level)
        boxes = events.groupBy("node", "parent", "box").agg(
            F.min("lat").alias("lat0"), F.max("lat").alias("lat1"), F.min("lon").alias("lon0"), F.max("lon").alias("lon1"),
            F.min("t").alias("t0"), F.max("t").alias("t1"), F.count(F.lit(1)).alias("n"), F.min(F.struct("t", "lat", "lon")).alias("one"))
        near = boxes.select(F.col("node").alias("u"), F.col("parent").alias("u_parent"), F.col("box").alias("u_box"), *boxes.columns[3:])
        far = boxes.select(F.col("node").alias("v"), F.col("parent").alias("v_parent"), F.col("box").alias("v_box"),
                           *[F.col(c).alias(f"b_{c}") for c in boxes.columns[3:]])
        both = pairs.join(near, ["u", "u_parent"]).join(far, ["v", "v_parent"])
        gap = F.greatest(F.col("b_t0") - F.col("t1"), F.col("t0") - F.col("b_t1"))
        possible = (gap <= WINDOW_S) & (_nearest_km() <= F.lit(RADIUS_KM + _ROUNDING_KM))
        few = F.lit(level == _MAX_LEVEL) | (F.col("n") * F.col("b_n") <= _COMPARED)
        state = F.when(_in_reach("one", "b_one"), "linked").when(few, "compare").otherwise("split")
        both = materialize(both.where(possible).select("u", "v", "cu", "cv", "u_box", "v_box", state.alias("state")), "edge_boxes")
        event = F.struct("t", "lat", "lon")
        found = (both.where(F.col("state") == "compare")
                 .join(events.select(F.col("node").alias("u"), F.col("box").alias("u_box"), event.alias("a")), ["u", "u_box"])
                 .join(events.select(F.col("node").alias("v"), F.col("box").alias("v_box"), event.alias("b")), ["v", "v_box"])
                 .where(_in_reach("a", "b")).select("cu", "cv"))
        found = found.union(both.where(F.col("state") == "linked").select("cu", "cv"))
        links = materialize((found if links is None else found.union(links)).distinct(), "edge_links")
        pairs = (both.where(F.col("state") == "split").join(links, ["cu", "cv"], "left_anti")
                 .select("u", "v", "cu", "cv", F.col("u_box").alias("u_parent"), F.col("v_box").alias("v_parent")))
        if pairs.isEmpty():
            break
    return links


def aftershock_sequences(spark: SparkSession, latest: DataFrame) -> DataFrame:
    """Sequence id (least ``net || code``) and size for every locatable event.

    ``latest`` holds one row per event (``net``, ``code``, ``time``,
    ``geometry``).
    """
    pts = materialize(_points(latest), "points")
    all_groups = materialize(_groups(pts), "groups")
    groups = all_groups.drop("n", "first_id").withColumn("component", F.col("node"))

    # Step 2: each group's link to the least group, then one link between any two components that those leave.
    least = _group_pairs(groups, linked=True).groupBy(F.greatest("u", "v").alias("u")).agg(F.min(F.least("u", "v")).alias("v"))
    groups = _merged(groups, forest_roots(least))
    left_apart = _group_pairs(groups, linked=True).select(F.col("cu").alias("u"), F.col("cv").alias("v"))
    groups = _merged(groups, connected_components(left_apart))

    # Step 3: only groups still apart.
    open_pairs = materialize(_group_pairs(groups, linked=False), "open_pairs")
    groups = groups.select("node", "component")
    if not open_pairs.isEmpty():
        edge_links = _edge_links(pts, open_pairs).select(F.col("cu").alias("u"), F.col("cv").alias("v"))
        groups = _merged(groups, connected_components(edge_links))

    groups = groups.join(all_groups.select("node", "n", "first_id"), "node")
    stats = groups.groupBy("component").agg(F.min("first_id").alias("sequence_id"), F.sum("n").alias("sequence_size"))
    of_group = groups.select("node", "component").join(stats, "component").drop("component")
    return pts.select("net", "code", "node").join(of_group, "node").select("net", "code", "sequence_id", "sequence_size")


def sequence_summary(sequences: DataFrame, latest: DataFrame, min_events: int = 2) -> DataFrame:
    """One row per sequence of at least ``min_events`` events: span and mainshock.

    The mainshock is the largest magnitude (NULL lowest), then the earliest
    time, then the smallest ``net`` and ``code``.  ``duration_hours`` runs from
    the first to the last event.
    """
    joined = sequences.where(F.col("sequence_size") >= min_events).join(
        latest.select("net", "code", "time", "mag", "place"), ["net", "code"])
    key = F.struct(
        F.col("mag").isNull().alias("mag_null"), (-F.col("mag")).alias("neg_mag"), F.col("time"),
        F.col("net"), F.col("code"), F.col("mag"), F.col("place"))
    agg = joined.groupBy("sequence_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.min(key).alias("m"))
    seconds = utc_text_to_seconds(F.col("last_time")) - utc_text_to_seconds(F.col("first_time"))
    return agg.select(
        "sequence_id", "events", "first_time", "last_time",
        (seconds.cast("double") / 3600.0).alias("duration_hours"),
        F.col("m.net").alias("mainshock_net"), F.col("m.code").alias("mainshock_code"),
        F.col("m.mag").alias("mainshock_mag"), F.get(F.split(F.col("m.place"), "of", -1), F.lit(1)).alias(
            "mainshock_area"),
    )
