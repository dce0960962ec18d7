"""Polled games joined to the bronze layer, on games made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rookery.plans import archive_jobs, report_jobs

TAGS = '[Event "Rated Blitz game"]\n[Site "https://example.test/{0}"]\n[White "{1}"]\n[Black "bob"]\n[Result "{2}"]\n{3}'
EVALS = "1. e4 { [%eval 0.2] } e5 { [%eval 0.3] } 2. Nf3 { [%eval 0.1] }"


def _poll(msg_id, game_id, text, **more):
    return msg_id, "ann", dt.datetime(2025, 3, 5), json.dumps({"id": game_id, "pgn": text, "players": {}} | more)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("polled") / "root")
    archive = [TAGS.format("A", "ann", "1-0", '[Opening "Old"]\n') + "\n" + EVALS,
               TAGS.format("B", "ann", "1/2-1/2", "") + "\n1. d4"]
    lines = [line for record in archive for line in record.split("\n") + [""]]
    spark.createDataFrame([(n, "f.pgn", line) for n, line in enumerate(lines)],
                          "line_id long, file_name string, line string").write.parquet(f"{root}/pgn_lines.parquet")
    polls = [_poll(1, "A", "ignored"), _poll(2, "a", "﻿" + (TAGS.format("other", "ann", "0-1", '[Opening "Old"]\n')
                                                                + "\n" + EVALS + " e6").replace("\n", "\r\n")),
             _poll(3, "C", None), _poll(4, "D", "x", error="no such game")]
    spark.createDataFrame(polls, "msg_id long, polled_account string, fetched_at timestamp, body string").write.parquet(
        f"{root}/api_exports.parquet")
    return root


def test_moves_are_paired(spark, root):
    games = {r.game_id: r for r in archive_jobs.bronze_games(spark, root).collect()}
    assert [m.san for m in games["A"].white_moves] == ["e4", "Nf3"]
    assert [m and m.san for m in games["A"].black_moves] == ["e5", None]
    assert set(games) == {"A", "B"} and games["A"].white_moves[0].asDict().keys() == {
        "san", "clock", "eval", "mate_in", "move_type", "piece", "dest", "is_capture", "is_check", "is_mate"}


def test_only_new_polled_games_are_added(spark, root):
    games = {r.game_id: r for r in archive_jobs.append_polled_games(spark, root).collect()}
    assert {k: r.source for k, r in games.items()} == {"A": "archive", "B": "archive", "a": "api", "C": "api"}
    assert (games["a"].result, games["a"].opening, len(games["a"].black_moves)) == ("Black Won", "Old", 2)
    assert games["C"].white_moves == [] and games["C"].black_moves == []


def test_opening_shift(spark, root):
    rows = {r.opening: tuple(r)[1:] for r in report_jobs.opening_shift(spark, root).collect()}
    assert rows == {"Old": (1, 1, 0.5, 0.5, 0.0, 0.0, 1.0, 0.0, 0.0), None: (1, 1, 0.5, 0.5, 0.0, 0.0, 0.0, 0.0, 1.0)}


def test_quality_shift_counts_games_with_evaluations(spark, root):
    rows = report_jobs.player_quality_shift(spark, root).collect()
    assert len(rows) == 12 and {r.player for r in rows} == {"ann", "bob"}
    assert {p: (sum(r.new_moves for r in rows if r.player == p), sum(r.past_moves for r in rows if r.player == p))
            for p in ("ann", "bob")} == {"ann": (2, 2), "bob": (2, 1)}
    assert all(r.share_change == r.new_share - r.past_share for r in rows)
