"""Game records cut from archive lines, against a plain Python splitter."""

from __future__ import annotations

from rookery.sources.archive import game_records, land_raw_archive

# Made-up export files for the test: a comment line, a byte-order mark,
# CRLF endings, extra blank lines and a record spanning many line buckets.
FILES = {
    "exports/a.pgn": ["\ufeff% Games for user: a", "", '[Event "Rated Blitz game"]',
                      '[Site "https://example.test/g1"]', "", "1. e4 e5 1-0", "", "",
                      '[Event "Casual Rapid game"]', "", "1. d4 *", ""],
    "exports/b.pgn": ['[Event "Rated Bullet game"]\r', '[Site "?"]\r', "\r", "1. c4\r",
                      "2. Nf3 1/2-1/2\r", "\r"],
}


def _lines(spark):
    rows, line_id = [], 100
    for name, lines in FILES.items():
        for line in lines:
            rows.append((line_id, name, line))
            line_id += 1
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def _expected():
    out, line_id = [], 100
    for name, lines in FILES.items():
        current = None
        for line in lines:
            text = line[:-1] if line.endswith("\r") else line
            text = text.lstrip("\ufeff")
            if text.startswith("[Event "):
                current = [line_id, []]
                out.append((name, current))
            if current is not None:
                current[1].append(text)
            line_id += 1
    result = []
    for name, (first, texts) in out:
        body = list(texts)
        while body and not body[-1].strip():
            body.pop()
        result.append((name, first, len(texts), "\n".join(body)))
    return sorted(result)


def test_records_match_splitter_for_any_bucket_size(spark):
    lines = _lines(spark)
    for bucket in (1, 2, 3, 1 << 20):
        got = sorted(tuple(r) for r in game_records(lines.repartition(5), bucket).collect())
        assert got == _expected()


def test_records_on_odd_archive_cover_every_event_line(spark, odd_root):
    lines = spark.read.parquet(f"{odd_root}/pgn_lines.parquet")
    records = game_records(lines, bucket_lines=64)
    starts = lines.filter("regexp_replace(line, '^\\uFEFF', '') like '[Event %'").count()
    assert records.count() == starts
    assert records.filter("record_text not like '[Event %'").count() == 0


def test_records_equal_sql_statement(spark, odd_root):
    import duckdb

    from rookery.sources.archive import GAME_RECORDS_SQL
    path = f"{odd_root}/pgn_lines.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pgn_lines AS SELECT * FROM read_parquet('{path}')")
    expected = sorted(tuple(r) for r in con.execute(GAME_RECORDS_SQL).fetchall())
    got = sorted(tuple(r) for r in game_records(spark.read.parquet(path), 50).collect())
    assert got == expected


def test_landed_files_with_hidden_and_odd_names(spark, tmp_path):
    # Made-up file names: hidden ones, one like a number, one with odd characters.
    names = ["e/_ann.pgn", ".x.pgn", "007", "a b+c=%41.pgn", "_top.pgn"]
    lines = spark.createDataFrame(
        [(10 * k + i, name, text) for k, name in enumerate(names) for i, text in enumerate(["\ufeffb", "", "a\r"])],
        "line_id long, file_name string, line string")
    got = {r["file_name"]: (r["lines"], r["source_lines"], r["matched"])
           for r in land_raw_archive(lines, str(tmp_path / "raw")).collect()}
    assert got == dict.fromkeys(names, (3, 3, True))
    for name in names:
        assert (tmp_path / "raw" / name).read_bytes() == "\ufeffb\n\na\r\n".encode()
