"""Brute-force geometry in exact arithmetic, giving the expected results in tests."""

from __future__ import annotations

from fractions import Fraction


def clean(ring):
    out = []
    for v in ring:
        p = (v["x"], v["y"]) if isinstance(v, dict) else (v.x, v.y) if hasattr(v, "x") else tuple(v)
        if not out or out[-1] != p:
            out.append(p)
    if out and out[0] != out[-1]:
        out.append(out[0])
    return out


def parts_of(geom):
    if geom is None:
        return []
    parts = geom["parts"] if isinstance(geom, dict) else geom.parts
    return [[clean(r) for r in part] for part in parts]


def _orient(a, b, c):
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (v > 0) - (v < 0)


def on_segment(p, a, b):
    if _orient(a, b, p) != 0:
        return False
    return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def point_in_part(p, part):
    px, py = map(Fraction, p)
    inside = False
    for ring in part:
        for a, b in zip(ring, ring[1:]):
            if on_segment(p, a, b):
                return True
            ay, by = Fraction(a[1]), Fraction(b[1])
            if (ay > py) != (by > py):
                ax, bx = Fraction(a[0]), Fraction(b[0])
                xc = ax + (py - ay) * (bx - ax) / (by - ay)
                if px < xc:
                    inside = not inside
    return inside


def point_in_geom(p, geom):
    return any(point_in_part(p, part) for part in parts_of(geom))


def segments_touch(p1, p2, q1, q2):
    d1, d2 = _orient(p1, p2, q1), _orient(p1, p2, q2)
    d3, d4 = _orient(q1, q2, p1), _orient(q1, q2, p2)
    if d1 == d2 == d3 == d4 == 0:
        return (
            max(min(p1[0], p2[0]), min(q1[0], q2[0])) <= min(max(p1[0], p2[0]), max(q1[0], q2[0]))
            and max(min(p1[1], p2[1]), min(q1[1], q2[1])) <= min(max(p1[1], p2[1]), max(q1[1], q2[1]))
        )
    return d1 * d2 <= 0 and d3 * d4 <= 0


def geoms_intersect(g1, g2):
    p1, p2 = parts_of(g1), parts_of(g2)
    for a in p1:
        for b in p2:
            for ra in a:
                for rb in b:
                    for s in zip(ra, ra[1:]):
                        for t in zip(rb, rb[1:]):
                            if segments_touch(s[0], s[1], t[0], t[1]):
                                return True
            if a and a[0] and point_in_part(a[0][0], b):
                return True
            if b and b[0] and point_in_part(b[0][0], a):
                return True
    return False
