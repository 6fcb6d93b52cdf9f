"""Raster coverages as tile tables, and the cell-level operators over them.

A coverage is a table of tiles ``(rid, coverage, tx, ty, width, height,
upper_left_x, upper_left_y, scale_x, scale_y, skew_x, skew_y, srid, bands)``
where each band holds row-major ``values``. Cell (i, j) of a tile has the
global index ``px = tx*16 + i``, ``py = ty*16 + j``.

Design for scale:

* Tiles stay whole while they move. Cells are exploded (``posexplode``) only
  inside the task that needs them, never shuffled one row per cell unless
  an aggregation on cells requires it, and then after map-side combining.
* Duplicate deliveries of a tile place are resolved once by
  :func:`resolve_tiles`: only the groups that really conflict are exploded
  and merged cell by cell (larger rid wins); all other tiles pass untouched.
* 3x3 neighbourhoods (slope, TPI) use a halo exchange: every tile sends its
  border rows and columns (68 of 256 values) to its eight neighbours instead
  of sending every cell nine times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.geodesy import let
from tessella.session import settle

TILE = 16  # cells per tile side in the global index
#: Tile keys that are sent to every task, at most: about 50 MB.
MOST_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class Grid:
    """Affine grid of a coverage: centre of cell (px, py) is
    ``(x0 + (px + 0.5) * sx, y0 + (py + 0.5) * sy)``."""

    x0: float
    y0: float
    sx: float
    sy: float

    def cx(self, px: Column) -> Column:
        return F.lit(self.x0) + (px + 0.5) * self.sx

    def cy(self, py: Column) -> Column:
        return F.lit(self.y0) + (py + 0.5) * self.sy


def grid_of(tiles: DataFrame) -> Grid:
    """The common grid of a coverage, checked to be shared by all its tiles.

    One aggregate row comes back to the driver; a coverage whose tiles do not
    share one aligned grid is an error rather than a silent misplacement.
    """
    g = tiles.agg(
        F.min(F.col("upper_left_x") - F.col("tx") * TILE * F.col("scale_x")).alias("x0"),
        F.max(F.col("upper_left_x") - F.col("tx") * TILE * F.col("scale_x")).alias("x0_hi"),
        F.min(F.col("upper_left_y") - F.col("ty") * TILE * F.col("scale_y")).alias("y0"),
        F.max(F.col("upper_left_y") - F.col("ty") * TILE * F.col("scale_y")).alias("y0_hi"),
        F.min("scale_x").alias("sx"), F.max("scale_x").alias("sx_hi"),
        F.min("scale_y").alias("sy"), F.max("scale_y").alias("sy_hi"),
    ).first()
    if g is None or g["x0"] is None:
        raise ValueError("empty coverage")
    if abs(g["x0"] - g["x0_hi"]) > 1e-6 or abs(g["y0"] - g["y0_hi"]) > 1e-6 or \
            g["sx"] != g["sx_hi"] or g["sy"] != g["sy_hi"]:
        raise ValueError("tiles of the coverage do not share one aligned grid")
    return Grid(g["x0"], g["y0"], g["sx"], g["sy"])


def null_nodata(tiles: DataFrame) -> DataFrame:
    """Replace every no-data value (equal to its band's nodata) by NULL."""
    return tiles.withColumn("bands", F.transform("bands", lambda b: b.withField(
        "values", F.transform(b["values"], lambda v: F.when(
            b["nodata"].isNull() | (v != b["nodata"]), v)))))


def resolve_tiles(tiles: DataFrame) -> DataFrame:
    """One tile per (coverage, tx, ty), no-data as NULL; overlaps resolved per
    cell in favour of the larger rid.

    Places with several tiles are found from the tile keys alone, and stored, so
    that their number is known: without any, the tiles pass as they are, and few
    of them are sent to the tiles rather than the other way round. Such groups are
    exploded, merged with ``max_by`` per cell (map-side partial aggregation
    makes even a very large group of copies cheap) and packed back into one
    tile; all other tiles are never exploded.
    """
    keys = ["coverage", "tx", "ty"]
    dup_keys = settle(tiles.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                      .filter(F.col("_n") > 1).select(*keys, F.lit(True).alias("_dup")))
    repeated = dup_keys.count()
    tiles = null_nodata(tiles)
    if not repeated:
        return tiles
    if repeated <= MOST_BROADCAST_KEYS:
        dup_keys = F.broadcast(dup_keys)
    flagged = tiles.join(dup_keys, keys, "left")
    clean = flagged.filter(F.col("_dup").isNull()).drop("_dup")
    dup = flagged.filter(F.col("_dup")).drop("_dup")
    meta_cols = ["rid", "width", "height", "upper_left_x", "upper_left_y", "scale_x", "scale_y",
                 "skew_x", "skew_y", "srid", "source_file"]
    # One row per (tile, cell) carrying every band's value.
    cells = dup.select(*keys, "rid", "width", F.explode(F.sequence(
        F.lit(0), F.col("width") * F.col("height") - 1)).alias("k"), "bands").select(
        *keys, "rid", "k", F.transform("bands", lambda b: F.get(b["values"], F.col("k"))).alias("vals"))
    merged_cells = cells.groupBy(*keys, "k").agg(F.max_by("vals", "rid").alias("vals"))
    packed = merged_cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "vals"))).alias("m"))
    head = dup.groupBy(*keys).agg(F.max_by(F.struct(*meta_cols, F.transform(
        "bands", lambda b: F.struct(b["pixel_type"].alias("pixel_type"), b["nodata"].alias("nodata"))
    ).alias("band_meta")), "rid").alias("h"), F.max("width").alias("w"), F.max("height").alias("hgt"))
    rebuilt = head.join(packed, keys).select(
        *keys, *[F.col("h." + c).alias(c) for c in meta_cols if c not in ("width", "height")],
        F.col("w").alias("width"), F.col("hgt").alias("height"),
        F.transform(F.col("h.band_meta"), lambda bm, bi: F.struct(
            bm["pixel_type"].alias("pixel_type"), bm["nodata"].alias("nodata"),
            F.transform(F.sequence(F.lit(0), F.col("w") * F.col("hgt") - 1),
                        lambda k: F.get(F.col("m")[k], bi)).alias("values"))).alias("bands"))
    return clean.unionByName(rebuilt.select(*clean.columns))


def explode_cells(tiles: DataFrame, bands: list[int], with_centre: bool = False) -> DataFrame:
    """One row per cell: coverage, rid, tx, ty, px, py and ``b<n>`` per band (NULL = no data)."""
    picked = tiles.select(
        "coverage", "rid", "tx", "ty", "width", "upper_left_x", "upper_left_y", "scale_x", "scale_y",
        F.arrays_zip(*[F.coalesce(F.get(F.col("bands"), F.lit(b - 1))["values"], F.array().cast("array<double>"))
                       .alias(f"b{b}") for b in bands]).alias("z"))
    out = picked.select("*", F.posexplode("z").alias("k", "c"))
    i = F.col("k") % F.col("width")
    j = F.floor(F.col("k") / F.col("width"))
    cols = [
        "coverage", "rid", "tx", "ty",
        (F.col("tx") * TILE + i).cast("bigint").alias("px"),
        (F.col("ty") * TILE + j).cast("bigint").alias("py"),
    ] + [F.col(f"c.b{b}").alias(f"b{b}") for b in bands]
    if with_centre:
        cols += [(F.col("upper_left_x") + (i + 0.5) * F.col("scale_x")).alias("cx"),
                 (F.col("upper_left_y") + (j + 0.5) * F.col("scale_y")).alias("cy")]
    return out.select(*cols)


def band_stats(values: Column) -> Column:
    """Count, sum, mean, population deviation, min and max of the non-NULL
    values of an array, computed inside the row (no shuffle)."""
    def about_mean(t: Column) -> Column:
        square = F.aggregate(t["vals"], F.lit(0.0), lambda acc, v: acc + (v - t["mean"]) * (v - t["mean"]))
        has = t["n"] > 0
        return F.struct(
            t["n"].cast("bigint").alias("count"),
            F.when(has, t["total"]).alias("sum"),
            F.when(has, t["mean"]).alias("mean"),
            F.when(has, F.sqrt(square / t["n"])).alias("stddev"),
            F.when(has, F.array_min(t["vals"])).alias("min"),
            F.when(has, F.array_max(t["vals"])).alias("max"),
        )

    def sums(vals: Column) -> Column:
        total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
        return F.struct(vals.alias("vals"), F.size(vals).alias("n"), total.alias("total"))

    def with_mean(t: Column) -> Column:
        return t.withField("mean", F.when(t["n"] > 0, t["total"] / t["n"]))

    # Each intermediate is bound once, so the work is linear in the number of values.
    return let(let(let(F.filter(values, lambda v: v.isNotNull()), sums), with_mean), about_mean)


def cells_to_tiles(cells: DataFrame, value: str, keys=("coverage",)) -> DataFrame:
    """Pack cells ``(px, py, value)`` back into 16x16 tiles: ``(..., tx, ty, v)``
    with ``v`` of length 256, NULL where no cell was given. A group holds at
    most 256 cells, so collecting it is bounded."""
    k = (F.col("py") % TILE) * TILE + F.col("px") % TILE
    grouped = cells.groupBy(*keys, F.floor(F.col("px") / TILE).alias("tx"),
                            F.floor(F.col("py") / TILE).alias("ty")).agg(
        F.map_from_entries(F.collect_list(F.struct(k.alias("k"), F.col(value).alias("v")))).alias("m"))
    return grouped.select(*keys, "tx", "ty", F.transform(
        F.sequence(F.lit(0), F.lit(TILE * TILE - 1)), lambda i: F.col("m")[i]).alias("v"))


def square_values(tiles: DataFrame, band: int) -> DataFrame:
    """Resolved tiles as full 16x16 arrays ``v`` of one band (NULL outside the tile)."""
    b = F.get(F.col("bands"), F.lit(band - 1))["values"]
    v = F.transform(F.sequence(F.lit(0), F.lit(TILE * TILE - 1)), lambda k: F.when(
        (F.floor(k / TILE) < F.col("height")) & (k % TILE < F.col("width")),
        F.get(b, F.floor(k / TILE) * F.col("width") + k % TILE)))
    return tiles.select("coverage", "tx", "ty", v.alias("v"))


_SIDES = {
    # side as seen by the receiving tile: (dtx, dty of the receiver relative
    # to the sender, cells of the sender that it receives)
    "N": (0, 1, [(i, TILE - 1) for i in range(TILE)]),
    "S": (0, -1, [(i, 0) for i in range(TILE)]),
    "W": (1, 0, [(TILE - 1, j) for j in range(TILE)]),
    "E": (-1, 0, [(0, j) for j in range(TILE)]),
    "NW": (1, 1, [(TILE - 1, TILE - 1)]),
    "NE": (-1, 1, [(0, TILE - 1)]),
    "SW": (1, -1, [(TILE - 1, 0)]),
    "SE": (-1, -1, [(0, 0)]),
}


def with_halo(squares: DataFrame, keys=("coverage",)) -> DataFrame:
    """Attach to each 16x16 tile the 18x18 array ``p`` that adds a one-cell
    border taken from its eight neighbours (NULL where there is none)."""
    emitted = squares.select(*keys, F.explode(F.array(*[
        F.struct(
            (F.col("tx") + dtx).alias("tx"), (F.col("ty") + dty).alias("ty"), F.lit(side).alias("side"),
            F.array(*[F.col("v")[j * TILE + i] for (i, j) in cells]).alias("vals"))
        for side, (dtx, dty, cells) in _SIDES.items()])).alias("e")).select(*keys, "e.*")
    halos = emitted.groupBy(*keys, "tx", "ty").agg(
        F.map_from_entries(F.collect_list(F.struct("side", "vals"))).alias("h"))
    joined = squares.join(halos, [*keys, "tx", "ty"], "left")
    h = F.col("h")

    def side(name: str, idx) -> Column:
        return F.get(F.when(h.isNotNull(), h[name]), idx)

    def at(pos: Column) -> Column:
        r = F.floor(pos / (TILE + 2))
        c = pos % (TILE + 2)
        i, j = c - 1, r - 1
        inner_i = (i >= 0) & (i < TILE)
        inner_j = (j >= 0) & (j < TILE)
        return (F.when(inner_i & inner_j, F.col("v")[j * TILE + i])
                .when((j == -1) & inner_i, side("N", i))
                .when((j == TILE) & inner_i, side("S", i))
                .when((i == -1) & inner_j, side("W", j))
                .when((i == TILE) & inner_j, side("E", j))
                .when((i == -1) & (j == -1), side("NW", F.lit(0)))
                .when((i == TILE) & (j == -1), side("NE", F.lit(0)))
                .when((i == -1) & (j == TILE), side("SW", F.lit(0)))
                .otherwise(side("SE", F.lit(0))))

    padded = F.transform(F.sequence(F.lit(0), F.lit((TILE + 2) ** 2 - 1)), at)
    return joined.select(*keys, "tx", "ty", "v", padded.alias("p"))


def neighbourhood(padded: DataFrame, fn, name: str, keys=("coverage",)) -> DataFrame:
    """Apply ``fn(e, a, b, c, d, f, g, h, i)`` to every cell with data, where
    a..i are the 3x3 neighbours row by row from the north-west and a missing
    neighbour takes e's value. Returns cells ``(px, py, <name>)``."""
    p = F.col("p")

    def cell(k: Column) -> Column:
        i, j = k % TILE, F.floor(k / TILE)

        def nb(di, dj):
            v = p[(j + 1 + dj) * (TILE + 2) + (i + 1 + di)]
            return F.coalesce(v, p[(j + 1) * (TILE + 2) + (i + 1)])
        e = p[(j + 1) * (TILE + 2) + (i + 1)]
        return F.when(e.isNotNull(), fn(e, nb(-1, -1), nb(0, -1), nb(1, -1), nb(-1, 0), nb(1, 0),
                                        nb(-1, 1), nb(0, 1), nb(1, 1)))

    out = padded.select(*keys, "tx", "ty", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TILE * TILE - 1)), cell)).alias("k", name))
    return out.filter(F.col(name).isNotNull()).select(
        *keys, (F.col("tx") * TILE + F.col("k") % TILE).cast("bigint").alias("px"),
        (F.col("ty") * TILE + F.floor(F.col("k") / TILE)).cast("bigint").alias("py"), name)


def horn_slope_pct(cell_size: float):
    """Percent slope from the 3x3 window with Horn's (1981) weights."""
    def fn(e, a, b, c, d, f, g, h, i):
        p = ((c + 2 * f + i) - (a + 2 * d + g)) / (8 * cell_size)
        q = ((g + 2 * h + i) - (a + 2 * b + c)) / (8 * cell_size)
        return 100 * F.sqrt(p * p + q * q)
    return fn


def tpi(e, a, b, c, d, f, g, h, i):
    """Topographic position index: centre minus the mean of its 8 neighbours."""
    return e - (a + b + c + d + f + g + h + i) / 8


def slope_class(slope: Column) -> Column:
    """Classes of percent slope: 1 for (0, 15], 2 for (15, 30], 3 for (30, 9999), else NULL."""
    return (F.when((slope > 0) & (slope <= 15), F.lit(1)).when((slope > 15) & (slope <= 30), F.lit(2))
            .when((slope > 30) & (slope < 9999), F.lit(3)))
