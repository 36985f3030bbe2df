"""Planar geometry on grid cells, as native Column arithmetic.

A cell is a GeoJSON polygon whose rings are lists of [longitude, latitude]
vertices. The project reads a cell as the quadrilateral of the first four
vertices of its flattened rings, grown by a fixed buffer per corner, and
tests points against it with edge cross products (boundary included).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default buffer: degrees of longitude and latitude added outward at each corner.
BUFFER_LON = 0.0003
BUFFER_LAT = 0.0002
# Corner shift signs, in the listed vertex order NW, NE, SE, SW.
CORNER_SIGNS = ((-1, 1), (1, 1), (1, -1), (-1, -1))


def flat_numbers(rings: Column) -> Column:
    """Every number of every ring, in order (ring, vertex, longitude first)."""
    return F.flatten(F.flatten(rings))


def grid_coordinates(rings: Column) -> Column:
    """The grid reader's flat corner list: all numbers without the last two, as floats."""
    flat = flat_numbers(rings)
    return F.slice(flat, 1, F.greatest(F.size(flat) - 2, F.lit(0))).cast("array<float>")


def has_quad(rings: Column) -> Column:
    """True when the corner list (closing vertex dropped) holds at least eight numbers."""
    return F.coalesce(F.size(flat_numbers(rings)) - 2 >= 8, F.lit(False))


def buffered_corners(rings: Column, buffer_lon: float = BUFFER_LON, buffer_lat: float = BUFFER_LAT):
    """Four shifted (x, y) vertices of a cell, as a list of Column pairs."""
    flat = flat_numbers(rings)
    corners = []
    for i, (sx, sy) in enumerate(CORNER_SIGNS):
        x = F.get(flat, 2 * i) + F.lit(sx * buffer_lon)
        y = F.get(flat, 2 * i + 1) + F.lit(sy * buffer_lat)
        corners.append((x, y))
    return corners


def quad_columns(rings: Column, buffer_lon: float = BUFFER_LON, buffer_lat: float = BUFFER_LAT):
    """Named columns q0x..q3y of the buffered quadrilateral (NULL for short geometry)."""
    cols = []
    usable = has_quad(rings)
    for i, (x, y) in enumerate(buffered_corners(rings, buffer_lon, buffer_lat)):
        cols.append(F.when(usable, x).alias(f"q{i}x"))
        cols.append(F.when(usable, y).alias(f"q{i}y"))
    return cols


def point_in_quad(px: Column, py: Column, prefix: str = "q") -> Column:
    """Closed point-in-convex-quadrilateral test on columns ``{prefix}0x`` .. ``{prefix}3y``.

    The four edge cross products all share one sign (zeros allowed) exactly when
    the point lies inside or on the boundary. Any NULL input gives false.
    """
    xs = [F.col(f"{prefix}{i}x") for i in range(4)]
    ys = [F.col(f"{prefix}{i}y") for i in range(4)]
    cross = []
    for i in range(4):
        j = (i + 1) % 4
        cross.append((xs[j] - xs[i]) * (py - ys[i]) - (ys[j] - ys[i]) * (px - xs[i]))
    known = px.isNotNull() & py.isNotNull()
    for c in cross:
        known = known & c.isNotNull()
    same_sign = (F.least(*cross) >= 0) | (F.greatest(*cross) <= 0)
    return F.coalesce(known & same_sign, F.lit(False))


def signed_area(xs, ys) -> Column:
    """Signed shoelace area of a polygon given as lists of x and y Columns."""
    n = len(xs)
    total = None
    for i in range(n):
        j = (i + 1) % n
        term = xs[i] * ys[j] - xs[j] * ys[i]
        total = term if total is None else total + term
    return total / 2


def triangle_area(p1, p2, p3) -> Column:
    """Unsigned area of a triangle of (x, y) Column pairs."""
    return F.abs(signed_area([p1[0], p2[0], p3[0]], [p1[1], p2[1], p3[1]]))


def quad_area(p1, p2, p3, p4) -> Column:
    """Area of a quadrilateral as two triangles on the 1-3 diagonal."""
    return triangle_area(p1, p2, p3) + triangle_area(p1, p3, p4)
