"""Raw lines of delivered CSV files, parsed into feed rows.

Each file's first line is its header; fields of the other lines are bound to
names through that header, so files that list their columns in another order
load correctly.

A record's fields are split at commas.  A field that begins with a double quote is
quoted: commas up to the next lone quote belong to it, and ``""`` is one quote.
Text between the closing quote and the next comma belongs to the field too, and a
field that is never closed runs to the end.  Other quotes are ordinary.  Two
dialects differ in the backslash:

* ``plain`` - it is an ordinary character.
* ``escaped`` - it makes the next character literal, inside and outside quotes
  (so ``\\,`` does not split, ``\\"`` is a quote).

Splitting is one ``regexp_extract_all`` per line, so parsing stays inside the
JVM and scales with the number of lines; headers are one small row per file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions import null_if_token
from feedsmith.schemas import FEED_COLUMNS, HEADER_TO_COLUMN

MAX_FIELDS = len(FEED_COLUMNS)

# What stands inside quotes, the closing quote and the text up to the next comma.
# Nothing that was matched is given back, so long fields cost neither time nor stack.
_INSIDE = {"plain": r'([^"]*+(?:""[^"]*+)*+)', "escaped": r'([^"\\]*+(?:(?:""|\\[\s\S])[^"\\]*+)*+\\?+)'}
_OUTSIDE = {"plain": r"[^,]*+", "escaped": r"[^,\\]*+(?:\\[\s\S][^,\\]*+)*+\\?+"}
_ESCAPE = {"plain": '"(")', "escaped": r'["\\]([\s\S])'}


def split_fields(line: Column, dialect: str = "plain") -> Column:
    """Array of the raw field texts of a CSV line (quotes and escapes still in)."""
    outside = _OUTSIDE[dialect]
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f',("{_INSIDE[dialect]}"?+{outside}|{outside})'), 1)


def unquote_field(field: Column, dialect: str = "plain") -> Column:
    """Value of one raw field: outer quotes removed and escapes resolved."""
    inside = F.regexp_extract(field, f'^"{_INSIDE[dialect]}', 1)
    rest = F.regexp_replace(field, f'^"{_INSIDE[dialect]}"?+', "")
    if dialect == "escaped":
        rest = F.regexp_replace(rest, r"\\([\s\S])", "$1")
    return F.when(field.startswith('"'), F.concat(F.regexp_replace(inside, _ESCAPE[dialect], "$1"), rest)).otherwise(rest)


def parse_fields(line: Column, dialect: str = "plain") -> Column:
    """Array of unescaped field values of a CSV line."""
    return F.transform(split_fields(line, dialect), lambda f: unquote_field(f, dialect))


def _positions(dialect: str) -> tuple[Column, list[Column]]:
    """A header line's field names as ``_header``, and the 1-based position of each feed
    column among them (0 when the header lacks it)."""
    header = F.col("_header")
    return parse_fields(F.col("line"), dialect).alias("_header"), [
        F.array_position(header, name).cast("int").alias(f"_pos_{col}") for name, col in HEADER_TO_COLUMN.items()]


def _bind(fields: Column, position: Column) -> Column:
    value = F.when(position > 0, F.try_element_at(fields, position))
    return null_if_token(value)


def line_parser(dialect: str = "plain", keep_positions: bool = False) -> Callable[[DataFrame], DataFrame]:
    """:func:`parse_all` for many frames, such as the batches of a stream.  The
    expressions are built once: for a few lines that takes longer than to parse them."""
    header, positions = _positions(dialect)
    fields = parse_fields(F.col("line"), dialect).alias("_fields")
    bound = [F.size("_fields").alias("n_fields"),
             *[_bind(F.col("_fields"), F.col(f"_pos_{c}")).alias(c) for c in FEED_COLUMNS],
             *([F.col(f"_pos_{c}") for c in FEED_COLUMNS] if keep_positions else [])]

    def parse(lines: DataFrame) -> DataFrame:
        body = lines.where("line_no > 1 and line != ''").select("file_name", "line_no", "line", fields)
        headers = lines.where("line_no = 1").select("file_name", header).select("file_name", *positions)
        return body.join(headers, "file_name").select("file_name", "line_no", "line", *bound)
    return parse


def parse_all(lines: DataFrame, dialect: str = "plain", keep_positions: bool = False) -> DataFrame:
    """``file_name``, ``line_no``, ``line``, ``n_fields`` and the nine feed columns
    of every line but headers and empty ones."""
    return line_parser(dialect, keep_positions)(lines)


def without_over_long(parsed: DataFrame) -> DataFrame:
    """The feed rows of parsed lines that give no more than nine fields."""
    return parsed.where(f"n_fields <= {MAX_FIELDS}").drop("line", "n_fields")


def over_long(lines: DataFrame, dialect: str = "plain") -> DataFrame:
    """Lines that give more than nine fields, headers left out."""
    counted = lines.where("line_no > 1").select("file_name", "line_no", "line", F.size(split_fields(F.col("line"), dialect)).alias("n_fields"))
    return counted.where(F.col("n_fields") > MAX_FIELDS)


def parse_lines(lines: DataFrame, dialect: str = "plain",
                keep_positions: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines of feed files into feed rows bound by each file's header.

    Returns ``(rows, rejected)``: ``rows`` has ``file_name``, ``line_no`` and
    the nine feed columns (empty fields and null tokens null, missing trailing
    fields null); ``rejected`` holds ``file_name``, ``line_no``, ``line`` and
    ``n_fields`` of lines giving more than nine fields.  Empty lines and header
    lines give nothing.  ``keep_positions`` also keeps each file's header
    positions (``_pos_<column>``) on the rows.
    """
    parsed = parse_all(lines, dialect, keep_positions)
    return without_over_long(parsed), over_long(lines, dialect)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Feed rows of raw lines under plain CSV rules (lines with too many fields left out)."""
    return parse_lines(lines, "plain")[0]


def csv_scan_escaped(lines: DataFrame) -> DataFrame:
    """Feed rows of raw lines where doubled quotes and backslashes both escape."""
    return parse_lines(lines, "escaped")[0]
