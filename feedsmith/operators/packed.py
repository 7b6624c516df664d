"""Packed records: a whole CSV record quoted into the first field of a line.

* :func:`split_packed_rows` tokenises the id field the way the tolerant
  profile inspects it and names the first nine tokens.
* :func:`attach_split_fields` adds those nine names as ``_new`` columns.
* :func:`repair_packed_rows` puts a packed record's values back into their
  real columns, binding them through the file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.functions import null_if_token
from feedsmith.schemas import FEED_COLUMNS
from feedsmith.sources.lines import parse_fields

# Token of a packed id field: a double-quoted run without inner quotes (quotes
# kept) or a run without quotes and commas.  Empty quoted tokens are dropped.
TOKEN = r'"[^"]*"|[^",]+'

# Names given to the first nine tokens, in order.
SPLIT_NAMES = ["user_id", "start_watching", "session_id", "province", "city",
               "event_type", "content_name", "content_type", "device_type"]
SPLIT_COLUMNS = [f"{n}_new" for n in SPLIT_NAMES]


def split_tokens(df: DataFrame, column: str = "iduser") -> DataFrame:
    """Add ``n_tokens`` and the nine ``*_new`` columns (null unless at least
    nine tokens were found)."""
    tokens = F.filter(F.regexp_extract_all(F.col(column), F.lit(TOKEN), 0), lambda t: t != F.lit('""'))
    with_tokens = df.withColumn("_tokens", tokens)
    n = F.coalesce(F.size("_tokens"), F.lit(0))
    n = F.when(F.col("_tokens").isNull(), F.lit(0)).otherwise(n).cast("int")
    enough = n >= len(SPLIT_NAMES)
    named = {name: F.when(enough, F.col("_tokens")[i]) for i, name in enumerate(SPLIT_COLUMNS)}
    return with_tokens.withColumn("n_tokens", n).withColumns(named).drop("_tokens")


def split_packed_rows(rows: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``n_tokens`` and the nine split columns."""
    return split_tokens(rows).select("file_name", "line_no", "n_tokens", *SPLIT_COLUMNS)


def attach_split_fields(rows: DataFrame) -> DataFrame:
    """Every parsed row unchanged, followed by the nine split columns."""
    return split_tokens(rows).drop("n_tokens")


def is_packed(columns: list[str] = FEED_COLUMNS):
    """A row is packed when its id holds a comma and the other fields are null."""
    others = [F.col(c).isNull() for c in columns[1:]]
    cond = F.coalesce(F.col(columns[0]).contains(","), F.lit(False))
    for o in others:
        cond = cond & o
    return cond


def repair_packed_rows(rows_with_positions: DataFrame) -> DataFrame:
    """Unpack packed records into their real columns.

    Expects parsed rows carrying the header positions (``_pos_<column>``) of
    their file, as :func:`feedsmith.sources.lines.parse_lines` gives with
    ``keep_positions=True``.  The record is read as one plain CSV record
    (empty fields kept as positions) and field k goes to the column of the
    file's k-th header; missing or empty fields and null tokens give null."""
    packed = is_packed()
    record = parse_fields(F.col("iduser"), "plain")
    df = rows_with_positions.withColumn("_record", F.when(packed, record))
    repaired = {}
    for c in FEED_COLUMNS:
        pos = F.col(f"_pos_{c}")
        value = null_if_token(F.when(pos > 0, F.try_element_at(F.col("_record"), pos)))
        repaired[c] = F.when(F.col("_record").isNotNull(), value).otherwise(F.col(c))
    return df.withColumns(repaired).select("file_name", "line_no", *FEED_COLUMNS)
