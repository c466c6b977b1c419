"""Judging URLs by allow and block entries.

Entries live in a trie: host labels from the last to the first, then path
segments. The deepest entry on a URL's way decides, so a narrow entry beats a
wide one whatever its verdict. The trie holds the entries only, a list kept by
people, and is broadcast to the Arrow function that walks it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import ship_package

# A host ends at the first of these; a path at the first ? or #.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
MAX_ENTRIES = 1_000_000


def build_trie(entries: Iterable[tuple[str, str, str]]) -> dict:
    """Trie of (verdict, host, path prefix) entries. A node maps labels under
    ``hosts``, whole segments under ``paths`` and lists verdicts of entries
    that end there, each with the rest of its path (empty if the path ends
    with a slash)."""
    root: dict = {}
    for n, (verdict, host, path) in enumerate(entries):
        if n >= MAX_ENTRIES:
            raise ValueError(f"more than {MAX_ENTRIES} entries are too many to broadcast")
        if verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {verdict!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault("hosts", {}).setdefault(label, {})
        *segments, rest = path.split("/")
        for segment in segments:
            node = node.setdefault("paths", {}).setdefault(segment, {})
        # Of equal entries a block wins.
        ends = node.setdefault("ends", {})
        if ends.get(rest, ("",))[0] != "block":
            ends[rest] = (verdict, f"{host.lower()}{path}")
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(verdict, entry) of the deepest entry that fits: more host labels
    first, then a longer path."""
    best = None
    segments = path.split("/")
    node = trie
    for label in reversed(host.split(".")):
        node = node.get("hosts", {}).get(label)
        if node is None:
            break
        below: dict | None = node
        for depth, segment in enumerate(segments):
            ends = below.get("ends", {})
            if ends:
                rest = "/".join(segments[depth:])
                fits = [x for x in ends if rest.startswith(x)]
                best = ends[max(fits, key=len)] if fits else best
            # The last segment has no slash behind it.
            below = below.get("paths", {}).get(segment) if depth + 1 < len(segments) else None
            if below is None:
                break
    return best


def judge_urls(pages: DataFrame, entries: Iterable[tuple[str, str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of
    these names are replaced).

    ``entries`` are (verdict, host, path prefix); an entry fits its host and
    all subdomains. ``rule`` is the entry that decided, or NULL, where
    ``default`` holds. A URL that is NULL, empty or has no ``://`` gets an
    empty host and path. Rows are judged one by one: none is dropped or merged."""
    ship_package(pages.sparkSession)
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(entries))

    @F.pandas_udf("verdict string, rule string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) or (default, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["verdict", "rule"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    # Only A-Z change case; other letters of a host are kept as written.
    host = F.translate(F.regexp_extract(url, URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    cut = pages.withColumns({"host": host, "path": F.regexp_extract(url, URL, 2)})
    judged = cut.withColumn("__judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")}).drop("__judged")
