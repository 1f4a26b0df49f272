"""Histories, lapsed permits, follow-ups and density of listings against plain Python, on made-up submissions."""

from __future__ import annotations

import random
from datetime import date, timedelta

from sluice.operators import density, history

SUBMISSIONS = ("submission_id long, source_file string, name string, address string, listing_type string, bedroom_limit string, "
               "guest_limit string, expiration_date string, location string, grid_x string, grid_y string")
START = date(2026, 1, 5)


def made_up(n=1500, seed=1):
    """(row, what it says): listing, day, type, guests, expiry, accepted and position, as Python values."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        listing = draw.choice([0, 0, *range(12)])  # one listing is in every batch
        day = START + timedelta(draw.randrange(25))
        kind, guests = draw.choice(["Hotel ", "hotel", " Suite", " ", None]), draw.choice(["2", "04", None, "99999999999", "x"])
        expiry = draw.choice([START + timedelta(draw.randrange(0, 60, 7)), None])
        name, address = f"{draw.choice(['', '12 '])}inn {'abcdefghijklm'[listing]}", f"0{listing} Elm  St."
        bedrooms = draw.choice(["1", "1", "1", "-1"])
        x, y = draw.choice([100, 300, 301, 999, 1000, 1180]), draw.choice([0, 0, 199, 200, 201, -5])
        odd = draw.random()
        if odd < 0.02:
            name = address = None
        elif odd < 0.04:
            address = None
        folder = "notadate" if odd > 0.98 else f"{day:%d%m%Y}"
        row = (i, f"s3://b{i % 3}/validated-files/pass/{folder}/f.csv", name, address, kind, bedrooms, guests, expiry and f"{expiry:%d/%m/%Y}", None, f"{x}.7" if odd < 0.9 else "n/a", str(y))
        reason = "Missing mandatory fields" if not (name or address) else "Invalid Bedroom Limit" if bedrooms == "-1" else "Invalid Guest Limit" if guests == "x" else None
        key = (f"inn {'abcdefghijklm'[listing]}" if name else "", f"{listing} elm st" if address else "")
        rows.append((row, {"id": i, "key": key, "day": None if folder == "notadate" else day, "type": (kind or "").strip().lower() or None,
                           "guests": int(guests) if guests in ("2", "04") else None, "expires": expiry, "reason": reason, "at": (x, y) if odd < 0.9 else None}))
    return [r for r, _ in rows], [s for _, s in rows]


def states(said):
    """{listing id: [(day, type, guests, expiry)]} after each reported day."""
    known = {}
    for s in said:
        if s["reason"] is None and s["day"] and all(s["key"]):
            known.setdefault(s["key"], []).append(s)
    out = {}
    for rows in known.values():
        state, days = [None] * 3, {}
        for s in sorted(rows, key=lambda s: (s["day"], s["id"])):
            state = [new if new is not None else old for new, old in zip((s["type"], s["guests"], s["expires"]), state)]
            days[s["day"]] = tuple(state)
        out[min(s["id"] for s in rows)] = [(day, *state) for day, state in days.items()]
    return out


def test_listing_history(spark):
    rows, said = made_up()
    want = set()
    for listing, days in states(said).items():
        changes = [d for i, d in enumerate(days) if not i or d[1:] != days[i - 1][1:]]
        want |= {(listing, d[0], after[0] if after else None, *d[1:]) for d, after in zip(changes, [*changes[1:], None])}
    found = [tuple(r) for r in history.listing_history(spark.createDataFrame(rows, SUBMISSIONS)).collect()]
    assert set(found) == want and len(found) == len(want)


def test_lapsed_permits(spark):
    rows, said = made_up(seed=2)
    want = set()
    for listing, days in states(said).items():
        for permit in {d[3] for d in days if d[3]}:
            if late := [d[0] for d in days if d[3] == permit and d[0] > permit]:
                renewed = min((d[0] for d in days if d[0] > late[0] and d[3] and d[3] > permit), default=None)
                want.add((listing, permit, late[0], len(late), renewed))
    assert want and {tuple(r) for r in history.lapsed_permits(spark.createDataFrame(rows, SUBMISSIONS)).collect()} == want


def test_reject_followup(spark):
    rows, said = made_up(seed=3)
    want = {}
    for s in said:
        if s["reason"] and s["day"]:
            fixed = min((o["day"] for o in said if o["key"] == s["key"] != ("", "") and o["reason"] is None and o["day"] and o["day"] > s["day"]), default=None)
            want[s["id"]] = (s["day"], s["reason"], fixed, fixed and (fixed - s["day"]).days)
    found = history.reject_followup(spark.createDataFrame(rows, SUBMISSIONS)).collect()
    assert {r.submission_id: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_listing_density_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(density, "TILE", 450)  # so that neighbours lie in several tiles
    draw, rows, places = random.Random(4), [], {}
    for i in range(700):
        x, y = draw.choice([-3, 1000, draw.randrange(2500)]), draw.choice([-3, 1000, draw.randrange(2500)])
        places[i] = (x, y, guests := draw.randrange(9))
        rows.append((i, "s3://b/validated-files/pass/05012026/f.csv", f"inn {'abcdefghij'[i % 10]}", f"{i} elm st", None, None, str(guests), None, None, str(x), f"{y}.9" if y >= 0 else str(y)))
    rows.append((700, "s3://b/validated-files/pass/05012026/f.csv", "inn", "no place", None, None, "1", None, None, "n/a", "5"))
    near = {i: [b[2] for j, b in places.items() if j != i and (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 200 ** 2] for i, a in places.items()}
    found = {r.submission_id: (r.neighbours, r.nearby_guests) for r in density.listing_density(spark.createDataFrame(rows, SUBMISSIONS)).collect()}
    assert found == {i: (len(guests), sum(guests)) for i, guests in near.items()}


def test_density_counts_current_rows_only(spark):
    rows, said = made_up(seed=5)
    current = {}
    for s in sorted(said, key=lambda s: (s["day"] or START, s["id"])):
        if s["reason"] is None and s["day"] and all(s["key"]):
            current[s["key"]] = s
    found = density.listing_density(spark.createDataFrame(rows, SUBMISSIONS)).collect()
    assert {r.submission_id for r in found} == {s["id"] for s in current.values() if s["at"]} and sum(r.neighbours for r in found) % 2 == 0
