"""Every group of the release is large enough, cannot be cut further and overlaps no other."""

import random
from itertools import combinations

from ingestkit.operators.release import anonymous_groups, anonymous_user_release


def check_laws(users, found, k):
    """``users`` maps an id to its year and zip code, ``found`` to its row of the release."""
    assert set(found) == (set(users) if len(users) >= k else set())
    groups = {}
    for i, r in found.items():
        groups.setdefault((r.year_from, r.year_to, r.zip_from, r.zip_to, r.group_size), []).append(users[i])
    for (year_from, year_to, zip_from, zip_to, size), members in groups.items():
        assert len(members) == size >= k
        for n, ends in enumerate([(year_from, year_to), (zip_from, zip_to)]):
            values = sorted(m[n] for m in members)
            assert (values[0], values[-1]) == ends
            assert not any(values[at - 1] != values[at] for at in range(k, size - k + 1))
    for a, b in combinations(groups, 2):
        assert a[1] < b[0] or b[1] < a[0] or a[3] < b[2] or b[3] < a[2]


def test_laws_on_uneven_users(spark):
    draw = random.Random(3)
    users = {f"u{i}": (min(2020, 1950 + int(draw.expovariate(0.1))), f"{draw.choice([0, 0, 0, draw.randrange(40)]):05}") for i in range(900)}
    rows = [(i, f"{year}-05-06", f"{code}-1234", "2024-02-30T00:00:00.000Z") for i, (year, code) in users.items()]
    rows += [("no year", "soon", "12345", None), ("no zip", "1980-01-01", "1234", None), (None, None, None, None)]
    stored = spark.createDataFrame(rows, "id string, birthdate string, zip string, lastLogin string")
    for k in (10, 60):
        found = {r.id: r for r in anonymous_groups(stored, k).collect()}
        check_laws(users, found, k)
        assert {r.last_login_date for r in found.values()} == {None}


def test_too_few_users(spark):
    stored = spark.createDataFrame([(str(i), "1980-01-01", "12345", "2024-02-03T04:05:06.000Z") for i in range(10)], "id string, birthdate string, zip string, lastLogin string")
    assert anonymous_groups(stored.limit(9)).count() == anonymous_groups(stored.limit(0)).count() == 0
    assert {(r.group_size, str(r.last_login_date)) for r in anonymous_groups(stored).collect()} == {(10, "2024-02-03")}


def test_stored_users(spark, odd_tables):
    found = anonymous_user_release(spark, odd_tables)
    assert found.where("group_size < 10").count() == 0 < found.count()
    assert found.groupBy("year_from", "year_to", "zip_from", "zip_to", "group_size").count().where("count <> group_size").count() == 0
