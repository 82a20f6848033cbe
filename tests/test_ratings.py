"""Ratings against their defining equation, and forecasts that must not see the future.
The teams and results are made up for the tests."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from arenalytics.operators import ratings
from arenalytics.operators.forecasts import match_outcome_forecast
from arenalytics.plans import matches as plans

SCHEMA = (
    "match_id string, team_1_id string, team_2_id string, winner_id string, status string, "
    "started_at timestamp, finished_at timestamp, team string, gap int"
)
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_up(n_teams, n_matches, seed, leagues=1):
    """Matches of teams that mostly stay in their league, the better one winning more often."""
    rng = random.Random(seed)
    rows = []
    for n in range(n_matches):
        one = rng.randrange(n_teams)
        two = rng.randrange(n_teams)
        if rng.random() < 0.98:
            two = two // leagues * leagues + one % leagues
        won = rng.random() < 1 / (1 + math.exp((two - one) / n_teams * 6))
        begun = START + timedelta(hours=n)
        names = f"t{one}", f"t{min(two, n_teams - 1)}"
        rows.append((f"m{n}", *names, names[0] if won else names[1], "finished", begun, begun + timedelta(minutes=40), "x", 1))
    return rows


def check_equation(rows, got):
    played, won, met = Counter(), Counter(), defaultdict(Counter)
    for _, one, two, winner, status, *_ in rows:
        if status == "finished" and one and two and one != two and winner in (one, two):
            for team, other in ((one, two), (two, one)):
                played[team] += 1
                won[team] += team == winner
                met[team][other] += 1
    assert {t: (r.total_matches, r.wins) for t, r in got.items()} == {t: (played[t], won[t]) for t in played}
    for team, row in got.items():
        expected = sum(n / (1 + 10 ** ((got[other].rating - row.rating) / 400)) for other, n in met[team].items())
        # The largest remainder bounds the distance of every rating to the solution.
        assert abs(won[team] - expected - (row.rating - 1500) * math.log(10) / 400) < 0.1 * math.log(10) / 400
    if got:
        assert abs(sum(r.rating for r in got.values()) / len(got) - 1500) < 0.1


def rated(spark, rows):
    return {r.team_id: r for r in ratings.team_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize("leagues", [1, 5])
def test_every_team_meets_its_equation(spark, leagues):
    rows = made_up(40, 900, leagues, leagues)
    rows += [("a", "u1", "u2", "u1", "finished", START, START, "x", 1)] * 30  # one team always wins
    rows += [("b", "t1", "t2", "t3", "finished", START, START, "x", 1), ("c", "t1", None, "t1", "finished", START, START, "x", 1),
             ("d", "t1", "t2", "t1", "live", START, START, "x", 1), ("e", "t1", "t1", "t1", "finished", START, START, "x", 1),
             ("f", "t1", "t2", None, "finished", START, START, "x", 1)]
    check_equation(rows, rated(spark, rows))


def test_order_and_sides_do_not_matter(spark):
    rows = made_up(12, 200, 3)
    got = rated(spark, rows)
    swapped = [(m, two, one, *rest) for m, one, two, *rest in rows]
    random.Random(1).shuffle(swapped)
    again = rated(spark, swapped)
    assert all(abs(got[team].rating - again[team].rating) < 0.2 for team in got) and len(got) == len(again)


def test_ratings_of_a_lake(spark, small_lake):
    rows = [tuple(row) for row in plans.latest_match_rows(spark, small_lake).select("match_id", "team_1_id", "team_2_id", "winner_id", "status").collect()]
    check_equation(rows, {r.team_id: r for r in plans.team_ratings(spark, small_lake).collect()})


def test_mixture_is_the_shortest():
    moves = [[3.0, 1.0, 0.0], [1.0, -2.0, 1.0], [0.5, 0.5, 2.0]]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    shares = ratings._mixture(ratings.np.array([[dot(a, b) for b in moves] for a in moves]))
    length = lambda s: sum(sum(k * m[i] for k, m in zip(s, moves)) ** 2 for i in range(3))
    assert abs(sum(shares) - 1) < 1e-9
    for i in range(3):
        for j in range(3):
            changed = list(shares)
            changed[i] += 0.01
            changed[j] -= 0.01
            assert length(changed) >= length(shares) - 1e-9


def test_forecasts_see_nothing_later(spark):
    rows = made_up(10, 1500, 8)
    cutoff = START + timedelta(hours=1200)
    rows += [("n1", None, "t1", None, "scheduled", cutoff, None, "x", 1), ("n2", "new", "newer", None, "live", cutoff, None, "x", 1)]
    # Begun before the cutoff, but not ended: nothing to learn from.
    rows += [(f"open{n}", "t0", "t9", "t0", "finished", cutoff - timedelta(minutes=5), cutoff, "x", 1) for n in range(50)]
    forecast = lambda rows: {r.match_id: r for r in match_outcome_forecast(spark.createDataFrame(rows, SCHEMA), cutoff).collect()}
    got = forecast(rows)
    assert set(got) == {row[0] for row in rows if row[5] >= cutoff}
    assert all(0 < r.team_1_win_probability < 1 for r in got.values())
    assert got["n2"].team_1_win_probability == 0.5
    changed = [row if row[5] < cutoff and not row[0].startswith("open") else (*row[:3], row[2], "finished", row[5], START, "x", 1) for row in rows]
    changed = [row for row in changed if not row[0].startswith("open")]
    assert {m: round(r.team_1_win_probability, 9) for m, r in forecast(changed).items()} == {
        m: round(r.team_1_win_probability, 9) for m, r in got.items()
    }
    decided = [(got[m].team_1_win_probability, one == won) for m, one, two, won, *_ in rows if m in got and won and one != two]
    loss = -sum(math.log(p if won else 1 - p) for p, won in decided) / len(decided)
    assert loss < 0.64


def test_forecast_without_history(spark, small_lake):
    got = plans.match_outcome_forecast(spark, small_lake, START).select("team_1_win_probability").distinct().collect()
    assert [r[0] for r in got] == [0.5]
    assert match_outcome_forecast(spark.createDataFrame([], SCHEMA), START).count() == 0
