"""Text expressions: white space, escape decoding, padding and literal splits.

All helpers return Spark ``Column`` objects and stay inside whole-stage codegen.
White space is Unicode white space (tabs, no-break spaces, line breaks), which
``trim`` alone does not remove.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape sequences of the log, decoded in this order:
# '/nl/' -> backslash + 'n' (two characters, not a line break), '@047@' -> '/',
# '@059@' -> ';', '@092@' -> backslash.
ESCAPES = (("/nl/", "\\n"), ("@047@", "/"), ("@059@", ";"), ("@092@", "\\"))

# A run of two or more white-space characters, or a single one that is not a plain space: exactly the runs that
# collapsing changes, so ordinary single spaces are left alone.  Visible ASCII, most of any text, is passed over first.
_WS_RUN = r"(?U)(?![!-~])(?:\s{2,}|[^\S ])"
# Text of this kind without two spaces in a row has no such run.  Most lines are like that and skip the far slower
# search for Unicode white space.
_PRINTABLE = r"\A[ -~]*\z"
# Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Trimming looks up each end among all white space, so text that visibly has none there is left alone.
    """
    c = _col(c)
    bare = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def _may_hold_ws_run(c: Column) -> Column:
    return c.contains("  ") | ~c.rlike(_PRINTABLE)


def collapse_whitespace(c) -> Column:
    """Replace every run of Unicode white space by one space, without trimming."""
    c = _col(c)
    return F.when(_may_hold_ws_run(c), F.regexp_replace(c, _WS_RUN, " ")).otherwise(c)


def decode_escapes(c) -> Column:
    """Decode the log's escape sequences in order, and collapse white space, which none of them holds or stands for.

    Looking for text is much faster than replacing it, so lines without the start of any sequence skip that.
    """
    c = decoded = _col(c)
    for search, repl in ESCAPES:
        decoded = F.replace(decoded, F.lit(search), F.lit(repl))
    return collapse_whitespace(F.when(c.contains("@0") | c.contains("/nl/"), decoded).otherwise(c))


def pad9(c) -> Column:
    """Left-pad with '0' to 9 characters, keeping a leading '-' in front.

    Values of 9 characters or more are unchanged (plain ``lpad`` would truncate).
    """
    c = _col(c)
    signed = F.concat(F.lit("-"), F.lpad(F.substring(c, 2, 2147483647), 8, "0"))
    return F.when(F.length(c) >= 9, c).when(c.startswith("-"), signed).otherwise(F.lpad(c, 9, "0"))


def before_first(c, sep: str) -> Column:
    """Text before the first literal ``sep``; the whole text when absent."""
    c = _col(c)
    return F.when(c.contains(sep), F.substring_index(c, sep, 1)).otherwise(c)


def after_first(c, sep: str) -> Column:
    """Text after the first literal ``sep``; null when absent."""
    c = _col(c)
    return F.when(c.contains(sep), F.substring(c, F.instr(c, sep) + len(sep), F.lit(2147483647)))


def first_number(c) -> Column:
    """First run of ASCII digits as a BIGINT; null when there is none."""
    return F.regexp_substr(_col(c), F.lit("[0-9]+")).try_cast("bigint")


def apply_rule(c: Column, rule: str) -> Column:
    """One named text rule: utf8, strip, upper, lower, zfill9 (pad9) or ascii (decode_escapes)."""
    rules = {
        "utf8": lambda x: x.cast("string"),
        "strip": strip_whitespace,
        "upper": F.upper,
        "lower": F.lower,
        "zfill9": pad9,
        "pad9": pad9,
        "ascii": decode_escapes,
    }
    if rule not in rules:
        raise ValueError(f"unknown text rule {rule!r}; known: {sorted(rules)}")
    return rules[rule](c)
