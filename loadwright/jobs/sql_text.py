"""Pieces of expected-result SQL (DuckDB dialect): statements of what the jobs return.

The jobs' expected-result SQL runs over the warehouse tables registered as
views under their own names. These helpers spell the hash encodings and
NULL-safe comparisons once, so each expected-result query reads like the rule
it states.
"""

from __future__ import annotations

from collections.abc import Sequence

# Column kinds of the warehouse tables, for text forms in hashes.
KINDS = {
    "account_no": "s", "account_name": "s", "city": "s", "country_code": "s", "segment": "s",
    "credit_limit": "n", "email": "s", "opened_on": "d", "extract_date": "d", "src_file": "s",
    "txn_id": "n", "txn_ts": "t", "txn_date": "d", "amount": "n", "currency": "s", "channel": "s",
    "status": "s", "nation_key": "n", "merchant_ref": "s", "payload": "s",
    "l_partkey": "n", "l_suppkey": "n",
}


def text(col: str, kind: str | None = None) -> str:
    kind = kind or KINDS[col.split(".")[-1]]
    if kind == "s":
        return col
    if kind == "d":
        return f"strftime({col}, '%Y-%m-%d')"
    if kind == "t":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({col} AS VARCHAR)"


def token(col: str, kind: str | None = None) -> str:
    t = text(col, kind)
    return f"(CASE WHEN {col} IS NULL THEN '~' ELSE CAST(length({t}) AS VARCHAR) || ':' || {t} END)"


def safe_text(cols: Sequence[str], prefix: str = "") -> str:
    if not cols:
        return "'none'"
    return " || ".join(token(prefix + c, KINDS[c]) for c in cols)


def safe_hash(cols: Sequence[str], prefix: str = "") -> str:
    return f"md5({safe_text(cols, prefix)})"


def plain_hash(cols: Sequence[str], prefix: str = "") -> str:
    return "md5(" + " || ".join(text(prefix + c, KINDS[c]) for c in cols) + ")"


def same(cols: Sequence[str], left: str, right: str) -> str:
    """Every column NULL-safe equal between two aliases."""
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in cols) or "TRUE"


def region_case(col: str) -> str:
    return (f"CASE WHEN {col} BETWEEN 0 AND 7 THEN 'NORTH AMERICA' WHEN {col} BETWEEN 8 AND 13 "
            f"THEN 'SOUTH AMERICA' WHEN {col} BETWEEN 14 AND 18 THEN 'ASIA' WHEN {col} BETWEEN 19 AND 21 "
            f"THEN 'EUROPE' WHEN {col} BETWEEN 22 AND 25 THEN 'ASIA PACFIC' ELSE 'UNKNOWN' END")
