"""Top-three chances against a plain pooling of neighbours, on made-up runners."""

from __future__ import annotations

import random

from paddock.plans import outcomes


def _pooled(points: dict[float, list[int]]) -> list[tuple[float, float]]:
    """The best never-falling values: neighbours that fall are averaged until none do."""
    blocks: list[list] = []
    for share in sorted(points):
        blocks.append([sum(points[share]), len(points[share]), [share]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, shares = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + shares]
    return [(s, total / n) for total, n, shares in blocks for s in shares]


def test_chances_follow_the_pooled_curve(spark):
    rng = random.Random(8)
    points: dict[float, list[int]] = {}
    for _ in range(400):
        share = round(rng.random(), 2)
        points.setdefault(share, []).append(int(rng.random() < share))
    past = spark.createDataFrame([(s, sum(v) / len(v), float(len(v))) for s, v in points.items()],
                                 "share double, top3 double, runners double").repartition(5)
    curve = _pooled(points)
    asked = [0.0, 1.0, *[round(rng.random(), 6) for _ in range(200)], *points]
    cards = spark.createDataFrame([(i, s) for i, s in enumerate(asked)], "id long, share double")
    for row in outcomes.with_chances(cards, past).collect():
        below = [p for p in curve if p[0] <= row.share]
        above = [p for p in curve if p[0] >= row.share]
        if not below or not above:
            want = (above or below[::-1])[0][1]
        else:
            (x0, y0), (x1, y1) = below[-1], above[0]
            want = y0 if x0 == x1 else y0 + (y1 - y0) * (row.share - x0) / (x1 - x0)
        assert abs(row.top3_chance - want) < 1e-9, row
    assert outcomes.with_chances(cards, past.limit(0)).where("top3_chance is not null").count() == 0


def test_past_shares_count_a_runner_once(spark):
    """Made-up race: number 1 is stored twice, one runner has no odds and one no number."""
    rows = [(1, "1", "2", "1"), (7, "1", "9", "5"), (2, "2", " 4 ", "2 DH"), (3, "3", "4.0", "3"), (4, "4", "---", "4"),
            (5, None, "2", "1")]
    table = spark.createDataFrame(rows, "id long, horse_no string, win_odds string, pla string").selectExpr(
        "*", "date'2024-01-01' as race_date", "'ST' as course", "1 as race_no")
    got = {r.share: (r.top3, r.runners) for r in outcomes.past_shares(table).collect()}
    assert got == {0.5: (1.0, 1.0), 0.25: (0.5, 2.0)}
