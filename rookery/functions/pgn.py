"""PGN text as Spark column expressions.

A game record is one string.  Tags, movetext tokens, comments, clocks and
evals are pulled out with JVM regular expressions and array functions, so
parsing runs inside Spark's executors with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookery.functions.chess import PGN_RESULTS, piece_from_letter

# The tag section: leading lines that are blank or start with "[".
HEADER_PATTERN = r"\A(?:(?:[ \t]*|\[[^\n]*)(?:\n|\z))*+"
# One tag line: [Key "Value"], the value holding no double quote.
TAG_LINE_PATTERN = r'(?m)^\[([A-Za-z0-9_]+) "([^"\n]*)"\]$'
# Movetext tokens: a stray comment (skipped), or a SAN move with optional
# annotation marks and one optional following comment.
MOVE_TOKEN_PATTERN = (
    r"\{[^}]*\}"
    r"|(?:O-O(?:-O)?[+#]?|[A-Z]?[a-h]?[1-8]?x?[a-h][1-8](?:=[QRBN])?[+#]?)[!?]*"
    r"(?:\s*\{[^}]*\})?"
)
# What can stand between a SAN move and its comment.
AFTER_SAN = "!? \t\n\x0b\f\r"
CLOCK_PATTERN = r"\[%clk\s+(\d+:\d+(?::\d+)?)(?:\.\d*)?\]"
RAW_CLOCK_PATTERN = r"\[%clk\s+([^\]\s]+)\]"
EVAL_PATTERN = r"\[%eval\s+([^\]\s]+)\]"
MATE_STEP = 10


def header_text(record_text: Column) -> Column:
    return F.regexp_extract(record_text, HEADER_PATTERN, 0)


def movetext(record_text: Column, header: Column) -> Column:
    """Non-blank lines after the tag section, joined by single spaces."""
    rest = F.substring(record_text, F.length(header) + 1, F.length(record_text) + 1)
    return F.trim(F.regexp_replace(rest, r"\s*\n\s*", " "))


def tag_entries(header: Column) -> Column:
    """Tag lines as ``array<struct<key, value>>`` in file order."""
    keys = F.regexp_extract_all(header, F.lit(TAG_LINE_PATTERN), 1)
    values = F.regexp_extract_all(header, F.lit(TAG_LINE_PATTERN), 2)
    return F.zip_with(keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value")))


def last_wins(entries: Column) -> Column:
    """Keep one entry per key, the last one, in order of last appearance."""
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.aggregate(
        entries, empty,
        lambda acc, e: F.concat(F.filter(acc, lambda x: x["key"] != e["key"]), F.array(e)))


def tag(tags: Column, name: str) -> Column:
    return F.try_element_at(tags, F.lit(name))


def result_label(result_tag: Column) -> Column:
    expr = None
    for token, label in PGN_RESULTS.items():
        cond = result_tag == F.lit(token)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(result_tag)


def signed_int(text: Column) -> Column:
    """``+4`` / ``-4`` / ``4`` as an integer; NULL when malformed."""
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def move_tokens(moves_text: Column) -> Column:
    """``array<struct<san, token>>`` of the SAN moves in movetext order; the
    token is the move with its annotation marks and its comment."""
    tokens = F.regexp_extract_all(moves_text, F.lit(MOVE_TOKEN_PATTERN), F.lit(0))
    moves = F.filter(tokens, lambda t: ~t.startswith("{"))
    return F.transform(moves, lambda t: F.struct(
        F.rtrim(F.substring_index(t, "{", 1), F.lit(AFTER_SAN)).alias("san"), t.alias("token")))


def clock_seconds(comment: Column) -> Column:
    """``[%clk H:M:S]`` or ``[%clk M:S]`` in whole seconds; NULL if absent."""
    parts = F.split(F.regexp_extract(comment, CLOCK_PATTERN, 1), ":")
    return F.aggregate(parts, F.lit(0), lambda total, part: total * 60 + part.try_cast("int"))


def raw_clock(comment: Column) -> Column:
    value = F.regexp_extract(comment, RAW_CLOCK_PATTERN, 1)
    return F.when(value != "", value)


def raw_eval(comment: Column) -> Column:
    value = F.regexp_extract(comment, EVAL_PATTERN, 1)
    return F.when(value != "", value)


def san_move_type(san: Column) -> Column:
    return (F.when(san.startswith("O-O-O"), F.lit("big_castling"))
            .when(san.startswith("O-O"), F.lit("small_castling"))
            .when(san.contains("="), F.lit("promotion"))
            .otherwise(F.lit("normal")))


def san_piece(san: Column) -> Column:
    """The piece that a SAN move names; a small first letter is a pawn's file."""
    return (F.when(san >= "a", F.lit("Pawn"))
            .when(san.startswith("O-O"), F.lit("King"))
            .otherwise(F.coalesce(piece_from_letter(F.substring(san, 1, 1)), F.lit("Pawn"))))


def san_destination(san: Column) -> Column:
    """The square that a SAN move ends with, or the castling move itself."""
    target = F.substring_index(F.rtrim(san, F.lit("+#")), "=", 1)
    return F.when(san.startswith("O-O"), target).otherwise(F.substring(target, -2, 2))


def resolve_mate_evals(plies: Column) -> Column:
    """Resolved evals, one per ply: a number is kept; a mate score ``#n``
    becomes the previous ply's resolved eval plus 10 when n > 0, else minus
    10, so consecutive mate scores accumulate; NULL when there is no
    previous eval.  Input elements carry ``num``, ``is_mate_score`` and
    ``mate_in``.  Games with mate scores take one left-to-right fold; the
    others keep their numbers.  ``plies`` should be a stored column, since it
    is read more than once."""
    start = F.struct(F.lit(None).cast("decimal(9,2)").alias("last"),
                     F.array().cast("array<decimal(9,2)>").alias("out"))

    def step(acc, p):
        step_size = F.when(p["mate_in"] > 0, MATE_STEP).otherwise(-MATE_STEP)
        value = F.when(~p["is_mate_score"], p["num"]) \
                 .otherwise((acc["last"] + step_size).cast("decimal(9,2)"))
        return F.struct(value.alias("last"), F.concat(acc["out"], F.array(value)).alias("out"))

    folded = F.aggregate(plies, start, step, lambda acc: acc["out"])
    return F.when(F.exists(plies, lambda p: p["is_mate_score"]), folded).otherwise(plies["num"])


def shifted(arr: Column, by: int) -> Column:
    """``arr`` moved ``by`` places to the right, NULL-padded, same length:
    element i of the result is element i - by of ``arr``.  Zipping an array
    with its shifted copy gives each element its predecessor without
    referring to the array inside a lambda."""
    out = arr
    for _ in range(by):
        out = F.array_prepend(out, F.lit(None))
    return F.slice(out, 1, F.size(arr))


__all__ = [
    "header_text", "movetext", "tag_entries", "last_wins", "tag", "result_label", "signed_int",
    "move_tokens", "clock_seconds", "raw_clock", "raw_eval", "san_move_type", "san_piece",
    "san_destination", "resolve_mate_evals", "shifted",
]
