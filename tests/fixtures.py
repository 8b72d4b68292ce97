"""Small hand-made source tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from chronomart.sources.reader import sources_from_frames
from chronomart.sources.schemas import SOURCE_SCHEMAS

OPEN = dt.date(9999, 12, 31)


def d(month: int, day: int, year: int = 2023) -> dt.date:
    return dt.date(year, month, day)


def ts(month: int, day: int, hour: int, year: int = 2023) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def make_sources(spark, membership=(), profile=(), domain_group=(), domain_versions=()):
    rows = {
        "aspnet_membership": membership,
        "aspnet_profile": profile,
        "domain_group": domain_group,
        "domain_versions": domain_versions,
    }
    frames = {
        name: spark.createDataFrame(list(data), SOURCE_SCHEMAS[name]) for name, data in rows.items()
    }
    return sources_from_frames(frames)


# Two members, three profiles (customer 3 has no membership), two owned groups and three domains
# (domain 300 sits in a group nobody owns). Domain 100 changes state on a month end.
GOLDEN = dict(
    membership=[
        (1, ts(1, 1, 9), d(1, 1), OPEN),
        (2, ts(2, 1, 10), d(2, 1), OPEN),
    ],
    profile=[
        (1, "DE", "Trial", None, d(1, 1), d(2, 1)),
        (1, "DE", "Freemium", None, d(2, 1), d(4, 10)),
        (1, "DE", "Premium", "Card", d(4, 10), OPEN),
        (2, "XK", None, None, d(2, 1), d(6, 15)),
        (3, "US", "Premium", "Card", d(1, 1), OPEN),
    ],
    domain_group=[
        (10, 1, d(1, 1), OPEN),
        (20, 2, d(2, 1), OPEN),
    ],
    domain_versions=[
        (100, 10, 0, 500, d(1, 5), d(2, 28)),
        (100, 10, 0, 501, d(2, 28), OPEN),
        (200, 20, 1, 5000, d(2, 10), OPEN),
        (300, 30, 0, 5001, d(3, 1), OPEN),
    ],
)
