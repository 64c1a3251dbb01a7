"""Allow and block lists for URLs, matched by a trie of host labels and path segments.

A rule names a host and the beginning of a path. It fits that host and every
subdomain of it when the URL's path starts with the rule's path. The trie is
keyed by host labels from the right (``org``, ``example``, ``www``); each host
node that ends a rule roots a second trie of whole path segments, whose last,
possibly unfinished segment is compared as a prefix. One walk down the trie
finds every fitting rule; the one with the longest host wins, then the one with
the longest path. Of two rules for the same place, the blocking one wins.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")
#: A broadcast trie takes a few hundred bytes a rule; this keeps it under about 500 MB.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


class _Node:
    """A host label or a whole path segment; ``ends`` holds unfinished last segments."""

    __slots__ = ("children", "paths", "ends")

    def __init__(self) -> None:
        self.children: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.ends: dict[str, Rule] = {}


def build_trie(rules: Iterable[Rule]) -> _Node:
    root = _Node()
    for n, rule in enumerate(rules):
        if n >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules; split the list by top-level domain")
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block: {rule}")
        host = root
        for label in reversed(rule.host.translate(_LOWER).split(".")):
            host = host.children.setdefault(label, _Node())
        host.paths = host.paths or _Node()
        *whole, last = rule.path.split("/")
        at = host.paths
        for segment in whole:
            at = at.children.setdefault(segment, _Node())
        if last not in at.ends or rule.verdict == "block":
            at.ends[last] = rule
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST_END.search(rest)
    host, rest = (rest, "") if end is None else (rest[: end.start()], rest[end.start():])
    return host.translate(_LOWER), _PATH_END.split(rest, maxsplit=1)[0]


def _longest_path(paths: _Node, path: str) -> Rule | None:
    best, at = None, paths
    for segment in path.split("/"):
        fitting = [end for end in at.ends if segment.startswith(end)]
        if fitting:
            best = at.ends[max(fitting, key=len)]
        at = at.children.get(segment)
        if at is None:
            break
    return best


def match(trie: _Node, host: str, path: str) -> Rule | None:
    """The fitting rule with the longest host, then the longest path."""
    best, at = None, trie
    for label in reversed(host.split(".")):
        at = at.children.get(label)
        if at is None:
            break
        if at.paths is not None:
            best = _longest_path(at.paths, path) or best
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: id, host, path, the deciding rule (host and path) and the verdict.

    Where no rule fits, ``rule`` is null and the verdict is ``default``. Null
    URLs and texts without a scheme have an empty host and path. Only the id and
    the URL are read, so other columns of any name do no harm; repeated rows are
    judged each. The rule list is bounded by ``MAX_RULES`` and broadcast.
    """
    rules = [tuple(rule) for rule in rules]
    build_trie(Rule(*rule) for rule in rules)  # reports a faulty rule before any task starts
    shared = pages.sparkSession.sparkContext.broadcast(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = build_trie(Rule(*rule) for rule in shared.value)
        for batch in batches:
            places = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [match(trie, *place) for place in places]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([h for h, _ in places], pa.string()), pa.array([p for _, p in places], pa.string()),
                 pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string())],
                names=[id_col, "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col).mapInArrow(
        judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
