"""The opening explorer against counts of every beginning in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from rookery.plans import archive_jobs, report_jobs


def test_tree_equals_all_beginnings(spark, odd_root):
    lines = defaultdict(Counter)
    for game in archive_jobs.bronze(spark, odd_root).select("result", "plies.san").collect():
        for n in range(1, len(game.san) + 1):
            lines[tuple(game.san[:n])][game.result] += 1
    want = {" ".join(line): (len(line), results.total(), results["White Won"] / results.total(),
                             results["Draw"] / results.total(), results["Black Won"] / results.total())
            for line, results in lines.items() if results.total() >= 2}
    got = {r.moves: tuple(r)[1:] for r in report_jobs.opening_tree(spark, odd_root).collect()}
    assert want and got == want
