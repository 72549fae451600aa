"""Automated accounts among people, all made up for the test."""

import random

import pytest

from tagflow.plans import accounts

SCHEMA = "user_id long, screen_name string, id long, text string, ts_ms long"
MINUTE = 60_000


def people(rng, count):
    """Posting at random times, in bursts, and now and then a greeting that they used before."""
    for user in range(count):
        time = rng.randrange(10 * MINUTE)
        for _ in range(rng.choice([1, 2, 3, 10, 40])):
            time += int(rng.expovariate(1 / rng.choice([MINUTE / 4, 5 * MINUTE])))
            greeting = rng.random() < 0.08
            yield user, "good morning" if greeting else f"words {rng.getrandbits(60):x}", time


def programs(rng, first):
    for k in range(20):  # repeats few texts at random times
        text = f"Buy item {rng.randrange(99)} now @someone {rng.choice(['today', 'here'])}"
        yield first, text, k * 7 * MINUTE + rng.randrange(7 * MINUTE)
    for k in range(25):  # posts something new every three minutes
        yield first + 1, f"Weather report {rng.getrandbits(60):x}", k * 3 * MINUTE + rng.randrange(4000)
    for k in range(2):  # a coincidence is no proof
        yield first + 2, "same", k * 3 * MINUTE + rng.randrange(MINUTE)


@pytest.mark.parametrize("with_programs", [True, False])
def test_programs_are_told_from_people(spark, with_programs):
    rng = random.Random(8)
    posts = [*people(rng, 150), *(programs(rng, 1000) if with_programs else [])]
    rows = [(user, f"name{user}", k, text, time) for k, (user, text, time) in enumerate(posts)]
    rows += [(*r[:4], r[4] + 1) for r in rows[::5]]  # sent twice
    found = {r.user_id: r for r in accounts.automated_authors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {u for u, r in found.items() if r.automated} == ({1000, 1001} if with_programs else set())
    assert len(found) == len({r[0] for r in rows})
    assert sum(r.statuses for r in found.values()) == len(posts)


def test_no_authors(spark):
    assert accounts.automated_authors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_feed_account_of_the_archive_is_found(spark, sf_dir):
    found = accounts.automated_accounts(spark, sf_dir).where("automated").collect()
    assert [r.screen_name for r in found] == ["kalimbo_feed"]
