"""Team ratings that weigh results by the strength of the opponents.

A team's strength ``x`` is its log-odds of beating an average team, so it beats a
team of strength ``y`` with probability ``1 / (1 + exp(y - x))``.  The strengths are
the only ones for which every team's wins, less the wins its matches let expect,
equal ``prior * x``: the most likely strengths if they scatter around 0.

Matches are first counted per pair of teams, so a round costs one join of the pairs
with the current strengths, whatever the number of matches.  A round moves each team
towards its own equation, and mixes the last few rounds so that their moves cancel
best (Anderson's method).  What is left of the equations bounds the error: no
strength is further from the solution than the largest remainder divided by ``prior``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from arenalytics.session import materialize

POINTS_PER_STRENGTH = 400 / math.log(10)
MEAN_RATING = 1500
REMEMBERED = 6  # rounds that are mixed
MAX_ROUNDS = 1000


def decided_matches(matches: DataFrame) -> DataFrame:
    """Finished matches that one of two different teams won, as ``winner`` and ``loser``."""
    one, two, winner = F.col("team_1_id"), F.col("team_2_id"), F.col("winner_id")
    decided = (F.col("status") == "finished") & (one != two) & ((winner == one) | (winner == two))
    loser = F.when(winner == one, two).otherwise(one)
    return matches.where(decided).select("*", winner.alias("winner"), loser.alias("loser"))


def pair_results(decided: DataFrame) -> DataFrame:
    """Matches between each two teams, and how many of them ``team`` won."""
    pair = [F.least("winner", "loser").alias("team"), F.greatest("winner", "loser").alias("opponent")]
    won = F.count(F.when(F.col("winner") < F.col("loser"), 1))
    return decided.groupBy(*pair).agg(F.count("winner").alias("matches"), won.alias("wins"))


def _both_sides(pairs: DataFrame, wins: Column) -> DataFrame:
    """``team``, ``matches`` and ``wins`` from each side's view, summed per team."""
    sides = F.array(
        F.struct("team", "matches", wins.alias("wins")),
        F.struct(F.col("opponent").alias("team"), "matches", (F.col("matches") - wins).alias("wins")),
    )
    return pairs.select(F.inline(sides)).groupBy("team").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))


def _mixture(products: np.ndarray) -> np.ndarray:
    """Shares, adding up to 1, whose mixture of moves is shortest.

    ``products`` has the inner products of the moves, oldest first."""
    last = len(products) - 1
    if not last:
        return np.ones(1)
    # Differences from the newest move turn this into plain least squares.
    gaps = products[:last, :last] - products[:last, last:] - products[last:, :last] + products[last, last]
    gaps += 1e-12 * np.trace(gaps) * np.eye(last)
    shares = np.linalg.lstsq(gaps, products[last, last] - products[:last, last], rcond=None)[0]
    return np.append(shares, 1 - shares.sum())


def _newest(name: str, value: Column) -> Column:
    """The list ``name`` with ``value`` at its end, cut to the rounds that are remembered."""
    longer = F.concat(F.col(name), F.array(value))
    return F.slice(longer, F.greatest(F.size(longer) - REMEMBERED + 1, F.lit(1)), F.lit(REMEMBERED))


def _mixed(shares: list[float]) -> Column:
    """Where the remembered points and their moves lead in these shares.

    The shares stay inside a list, so every round runs the same compiled code."""
    weights = F.array(*map(F.lit, shares))
    ends = F.zip_with("points", "moves", lambda point, move: point + move)
    return F.aggregate(F.zip_with(ends, weights, lambda end, share: end * share), F.lit(0.0), lambda total, part: total + part)


def team_strengths(pairs: DataFrame, prior: float = 1.0, tolerance: float = 5e-4) -> DataFrame:
    """``team``, ``matches``, ``wins`` and ``strength``, each strength within
    ``tolerance`` of the solution.  ``pairs`` is as ``pair_results`` returns it."""
    pairs = materialize(pairs)
    none = F.array().cast("array<double>")
    teams = materialize(_both_sides(pairs, F.col("wins")).select("*", none.alias("points"), none.alias("moves")))
    # Steepest possible slope of a team's equation if its opponents stood still.
    slope = prior + F.col("matches") / 4
    places = range(REMEMBERED)
    products = {(i, j): F.sum(slope * F.get("moves", F.lit(i)) * F.get("moves", F.lit(j))) for i in places for j in places if i <= j}
    strength, least = F.lit(0.0), math.inf
    for _ in range(MAX_ROUNDS):
        now = teams.withColumn("strength", strength)
        own, other = (now.select(F.col("team").alias(side), F.col("strength").alias(f"{side}_strength")) for side in ("team", "opponent"))
        chance = 1 / (1 + F.exp(F.col("opponent_strength") - F.col("team_strength")))
        expected = _both_sides(pairs.join(own, "team").join(other, "opponent"), F.col("matches") * chance)
        now = now.join(expected.select("team", F.col("wins").alias("expected")), "team")
        left = F.col("wins") - F.col("expected") - prior * F.col("strength")
        now = now.select(
            "team", "matches", "wins", "strength", left.alias("left"),
            _newest("points", F.col("strength")).alias("points"), _newest("moves", left / slope).alias("moves"),
        )
        seen = Observation()
        sums = [total.alias(f"{i} {j}") for (i, j), total in products.items()]
        teams = materialize(now.observe(seen, F.max(F.abs("left")).alias("left"), *sums))
        found = seen.get
        if (found["left"] or 0) <= tolerance * prior:
            return teams.select("team", "matches", "wins", "strength")
        known = [i for i in places if found[f"{i} {i}"] is not None]
        table = np.array([[found[f"{min(i, j)} {max(i, j)}"] for j in known] for i in known])
        if table[-1, -1] > 100 * least:
            # The mixture has led astray: half a move alone always comes nearer.
            least = math.inf
            teams = teams.withColumns({name: F.slice(name, -1, 1) for name in ("points", "moves")})
            strength = F.col("points")[0] + F.col("moves")[0] / 2
            continue
        least = min(least, table[-1, -1])
        strength = _mixed(_mixture(table).tolist())
    raise RuntimeError(f"team strengths did not settle within {MAX_ROUNDS} rounds")


def team_ratings(matches: DataFrame) -> DataFrame:
    """Rating of every team with a decided match.  Ratings scatter around 1500, and
    400 points more mean ten times the odds to win."""
    strengths = team_strengths(pair_results(decided_matches(matches)))
    return strengths.select(
        F.col("team").alias("team_id"), F.col("matches").alias("total_matches"), "wins",
        (MEAN_RATING + F.col("strength") * POINTS_PER_STRENGTH).alias("rating"),
    )
