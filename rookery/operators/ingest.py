"""Bronze ingest: game records to typed games, one row per game.

All parsing is column expressions on the record text, so nothing shuffles
until duplicates are removed.  The same game exported by both players is
kept once, from its record with the smallest ``first_line_id``; that step is
a hash aggregate with ``min_by``, whose map-side partial aggregation
collapses many copies of one game before they are shuffled.

The bronze row keeps its plies as an in-row array, so the silver features
that look at neighbouring plies need no window and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.chess import GAME_TYPE_KEYWORDS, OTHER_GAME_TYPE, WHITE_WON, BLACK_WON
from rookery.functions.time import parse_pgn_datetime

PLY_FIELDS = ["ply", "color", "san", "clock", "eval", "mate_in", "move_type", "piece", "dest",
              "is_capture", "is_check", "is_mate"]


def with_tags(records: DataFrame) -> DataFrame:
    """Add ``tag_entries`` (all tag lines in order) and ``tags`` (a map where
    the last repeat of a key wins) to game records."""
    header = pgn.header_text(F.col("record_text"))
    return (records.withColumn("_header", header)
            .withColumn("tag_entries", pgn.tag_entries(F.col("_header")))
            .withColumn("tags", F.map_from_entries(pgn.last_wins(F.col("tag_entries")))))


def game_tags(records: DataFrame) -> DataFrame:
    """One row per record and distinct tag key: ``first_line_id, tag, value``."""
    tagged = with_tags(records)
    return tagged.select("first_line_id", F.explode("tags").alias("tag", "value"))


def game_id(tags: Column, record_text: Column) -> Column:
    """Last path segment of an ``http`` Site, else SHA-256 of the record."""
    site = pgn.tag(tags, "Site")
    return (F.when(site.startswith("http"), F.substring_index(site, "/", -1))
            .otherwise(F.sha2(record_text, 256)))


def game_type(event: Column) -> Column:
    expr = None
    for word in GAME_TYPE_KEYWORDS:
        cond = event.rlike(f"(?i){word}")
        label = F.lit(word.capitalize())
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(OTHER_GAME_TYPE))


def header_columns(tags: Column) -> list[Column]:
    def t(name: str) -> Column:
        return pgn.tag(tags, name)

    tc = t("TimeControl")

    def tc_part(i: int) -> Column:
        return F.coalesce(F.get(F.split(tc, r"\+"), i).try_cast("int"), F.lit(0))

    return [
        game_type(t("Event")).alias("game_type"),
        F.coalesce(t("Event").rlike(r"(?i)\brated\b"), F.lit(False)).alias("is_rated"),
        t("White").alias("white"),
        t("Black").alias("black"),
        t("WhiteElo").try_cast("int").alias("white_elo"),
        t("BlackElo").try_cast("int").alias("black_elo"),
        parse_pgn_datetime(t("UTCDate"), t("UTCTime")).alias("start_ts"),
        tc_part(0).alias("tc_initial"),
        tc_part(1).alias("tc_increment"),
        t("Opening").alias("opening"),
        t("ECO").alias("eco"),
    ]


def result_columns(tags: Column) -> list[Column]:
    result = pgn.result_label(pgn.tag(tags, "Result"))
    return [
        result.alias("result"),
        (F.when(result == WHITE_WON, pgn.tag(tags, "White"))
         .when(result == BLACK_WON, pgn.tag(tags, "Black"))).alias("winner_name"),
        (F.when(result == WHITE_WON, F.lit("White"))
         .when(result == BLACK_WON, F.lit("Black"))).alias("winner_color"),
        pgn.tag(tags, "Termination").alias("termination"),
        pgn.signed_int(pgn.tag(tags, "WhiteRatingDiff")).alias("white_diff"),
        pgn.signed_int(pgn.tag(tags, "BlackRatingDiff")).alias("black_diff"),
    ]


def unique_games(records: DataFrame) -> DataFrame:
    """Tagged records reduced to one per game id (smallest first_line_id)."""
    tagged = with_tags(records).withColumn("game_id", game_id(F.col("tags"), F.col("record_text")))
    keep = F.struct("first_line_id", "file_name", "record_text", "tags", "_header")
    return (tagged.groupBy("game_id")
            .agg(F.min_by(keep, F.col("first_line_id")).alias("_r"))
            .select("game_id", "_r.*"))


def game_headers(records: DataFrame) -> DataFrame:
    games = unique_games(records)
    return games.select("game_id", *header_columns(F.col("tags")))


def game_results(records: DataFrame) -> DataFrame:
    games = unique_games(records)
    return games.select("game_id", *result_columns(F.col("tags")))


def scored_moves(moves_text: Column) -> Column:
    """The SAN moves of a movetext with their clocks and evals as written: a
    number, or a mate score still to be resolved against earlier evals."""
    read = F.transform(pgn.move_tokens(moves_text), lambda t: F.struct(
        t["san"].alias("san"),
        pgn.clock_seconds(t["token"]).alias("clock"),
        F.regexp_extract(t["token"], pgn.EVAL_PATTERN, 1).alias("eval")))
    return F.transform(read, lambda m: F.struct(
        m["san"].alias("san"),
        m["clock"].alias("clock"),
        m["eval"].startswith("#").alias("is_mate_score"),
        F.when(m["eval"].startswith("#"), F.substr(m["eval"], F.lit(2)).try_cast("int")).alias("mate_in"),
        F.when(m["eval"] != "", m["eval"].try_cast("decimal(9,2)")).alias("num")))


def ply(scored: Column, eval_: Column, i: Column) -> Column:
    """Ply ``i`` of a game as ``struct<PLY_FIELDS>``."""
    san = scored["san"]
    return F.struct(
        i.alias("ply"),
        F.when(i % 2 == 0, F.lit("White")).otherwise(F.lit("Black")).alias("color"),
        san.alias("san"),
        scored["clock"].alias("clock"),
        eval_.alias("eval"),
        scored["mate_in"].alias("mate_in"),
        pgn.san_move_type(san).alias("move_type"),
        pgn.san_piece(san).alias("piece"),
        pgn.san_destination(san).alias("dest"),
        san.contains("x").alias("is_capture"),
        san.contains("+").alias("is_check"),
        san.contains("#").alias("is_mate"),
    )


def bronze_games(records: DataFrame) -> DataFrame:
    """Typed games, one row per game id, with the plies in an array.

    Columns: game_id, first_line_id, file_name, the header columns, the
    result columns, total_moves (move pairs) and plies.
    """
    return typed_games(unique_games(records))


def typed_games(games: DataFrame) -> DataFrame:
    """Typed games with their plies, from tagged records that each have a
    ``game_id`` of their own."""
    staged = games.select(
        "game_id", "first_line_id", "file_name", "tags",
        scored_moves(pgn.movetext(F.col("record_text"), F.col("_header"))).alias("_scored"))
    staged = staged.withColumn("_evals", pgn.resolve_mate_evals(F.col("_scored")))
    return staged.select(
        "game_id", "first_line_id", "file_name",
        *header_columns(F.col("tags")),
        *result_columns(F.col("tags")),
        F.ceil(F.size("_scored") / 2).cast("int").alias("total_moves"),
        F.transform(F.arrays_zip("_scored", "_evals"),
                    lambda m, i: ply(m["_scored"], m["_evals"], i)).alias("plies"),
    )


def paired_moves(bronze: DataFrame) -> DataFrame:
    """Bronze games with ``white_moves`` and ``black_moves`` instead of plies.

    Both have one element for each pair of moves; Black's last is NULL when
    White moved last."""
    plies = F.transform("plies", lambda p: p.dropFields("ply", "color"))
    games = bronze.withColumn("_plies", plies)
    whites = F.filter("_plies", lambda p, i: i % 2 == 0)
    blacks = F.filter("_plies", lambda p, i: i % 2 == 1)
    return games.withColumn("white_moves", whites).withColumn(
        "black_moves", F.zip_with("white_moves", blacks, lambda w, b: b)).drop("_plies", "plies", "total_moves")


def polled_games(polls: DataFrame) -> DataFrame:
    """Bronze games from the PGN text of finished games polled from the web API,
    one row per ``game_id``, which is the poll's own id."""
    text = F.regexp_replace(F.coalesce("game.pgn", F.lit("")), r"\A\uFEFF|\r(?=\n|\z)", "")
    records = polls.select("game_id", F.lit(None).cast("string").alias("file_name"),
                           F.lit(None).cast("long").alias("first_line_id"), text.alias("record_text"))
    return typed_games(with_tags(records))


def game_plies(bronze: DataFrame) -> DataFrame:
    """One row per game and ply."""
    return bronze.select("game_id", F.inline("plies")).select("game_id", *PLY_FIELDS)


def initial_games(records: DataFrame) -> DataFrame:
    """The older, lighter ingest: raw date, eval and clock strings, and only
    the move pairs whose White move carries an eval."""
    games = unique_games(records)
    tags = F.col("tags")
    tokens = pgn.move_tokens(pgn.movetext(F.col("record_text"), F.col("_header")))

    def t(name: str) -> Column:
        return pgn.tag(tags, name)

    def side(tok: Column) -> Column:
        return F.struct(tok["san"].alias("san"),
                        pgn.raw_eval(tok["token"]).alias("eval"),
                        pgn.raw_clock(tok["token"]).alias("clock"))

    whites = F.filter(tokens, lambda tok, i: i % 2 == 0)
    blacks = F.filter(tokens, lambda tok, i: i % 2 == 1)
    paired = F.zip_with(whites, blacks, lambda w, b: F.struct(
        F.lit(0).alias("move_number"),
        side(w).alias("white"),
        F.when(b.isNotNull(), side(b)).alias("black")))
    pairs = F.transform(paired, lambda p, i: p.withField("move_number", i + 1))
    kept = F.filter(pairs, lambda p: p["white"]["eval"].isNotNull())
    return games.select(
        "game_id",
        t("Event").alias("event"),
        t("UTCDate").alias("partition_date"),
        t("UTCDate").alias("date"),
        t("UTCTime").alias("time"),
        t("White").alias("white"),
        t("Black").alias("black"),
        t("WhiteElo").try_cast("int").alias("white_elo"),
        t("BlackElo").try_cast("int").alias("black_elo"),
        t("Opening").alias("opening"),
        t("ECO").alias("eco"),
        t("Result").alias("result_token"),
        t("Termination").alias("termination"),
        kept.alias("moves"),
    )
