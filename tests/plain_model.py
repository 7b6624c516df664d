"""Plain-Python statements of the malformed-file rules, character by
character, used as brute-force expectations for the Spark jobs."""

from __future__ import annotations

import datetime as dt
import decimal
import re
import unicodedata

from feedsmith.schemas import FEED_COLUMNS, HEADER_TO_COLUMN, NULL_TOKENS

EPOCH = dt.datetime(1970, 1, 1)


def split_line(line: str, escaped: bool) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        value, done = None, i
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                ch = line[j]
                if escaped and ch == "\\" and j + 1 < n:
                    buf.append(line[j + 1])
                    j += 2
                    continue
                if ch == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line[j + 1] == ",":
                        value, done = "".join(buf), j + 1
                    break
                buf.append(ch)
                j += 1
        if value is None:
            j, buf = i, []
            while j < n and line[j] != ",":
                if escaped and line[j] == "\\" and j + 1 < n:
                    buf.append(line[j + 1])
                    j += 2
                    continue
                buf.append(line[j])
                j += 1
            value, done = "".join(buf), j
        fields.append(value)
        if done < n and line[done] == ",":
            i = done + 1
            continue
        return fields


def null_token(v):
    return None if v is None or v == "" or v in NULL_TOKENS else v


def parse_files(lines: list[tuple], escaped: bool):
    """``lines``: (file_name, line_no, line).  Returns (rows, rejected, headers)."""
    headers = {}
    for f, no, line in lines:
        if no == 1:
            headers[f] = split_line(line, escaped)
    rows, rejected = [], []
    for f, no, line in lines:
        if no == 1 or line == "" or f not in headers:
            continue
        fields = split_line(line, escaped)
        if len(fields) > len(FEED_COLUMNS):
            rejected.append((f, no))
            continue
        rows.append(bind(f, no, fields, headers[f]))
    return rows, rejected, headers


def bind(f, no, fields, header):
    out = {"file_name": f, "line_no": no}
    for name, col in HEADER_TO_COLUMN.items():
        k = header.index(name) if name in header else -1
        out[col] = null_token(fields[k]) if 0 <= k < len(fields) else None
    return out


DECIMAL_TEXT = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
TIME_TEXT = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})")


def coerce(v):
    if v is None or not DECIMAL_TEXT.fullmatch(v):
        return 0
    return int(decimal.Decimal(v).quantize(decimal.Decimal("1e-9")).to_integral_value(rounding=decimal.ROUND_DOWN))


def parse_time(v):
    if v is None:
        return None
    m = TIME_TEXT.fullmatch(v)
    if not m:
        return None
    mo, d, y, h, mi = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def title(v):
    if v is None:
        return None
    out, prev_letter = [], False
    for ch in v:
        letter = unicodedata.category(ch).startswith("L")
        if letter:
            out.append(ch.lower() if prev_letter else ch.upper())
        else:
            out.append(ch)
        prev_letter = letter
    return "".join(out)


TOKEN = re.compile(r'"[^"]*"|[^",]+')


def split_tokens(v):
    if v is None:
        return 0, [None] * 9
    toks = [t for t in TOKEN.findall(v) if t != '""']
    return len(toks), (toks[:9] if len(toks) >= 9 else [None] * 9)


def tolerant_row(r):
    province, city = title(r["province"]), title(r["city"])
    return (coerce(r["iduser"]), r["device_id"], r["content_name"], parse_time(r["start_watching"]) or EPOCH,
            r["content_type"], r["device_type"], province, city,
            None if province is None or city is None else f"{province}, {city}", coerce(r["playing_time_ms"]))


def _nulls_last(row: tuple) -> tuple:
    return tuple((v is None, v if v is not None else 0) for v in row)


def number_rows(rows: list[tuple]) -> list[tuple]:
    return [(i + 1, *r) for i, r in enumerate(sorted(rows, key=_nulls_last))]


def repair(r, header):
    others = [r[c] is None for c in FEED_COLUMNS[1:]]
    if r["iduser"] is None or "," not in r["iduser"] or not all(others):
        return r
    return bind(r["file_name"], r["line_no"], split_line(r["iduser"], False), header)
