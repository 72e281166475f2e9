"""URL filtering with many wildcard rules at once.

All rules are packed into one bit-parallel automaton: every character of a rule is one
bit, spread over as many 64-bit words as needed.  Reading one character of a URL shifts
all states and masks them, so the cost per URL does not depend on how the rules look.
URLs of a batch are read side by side.

Rules match a canonical URL: a dot, the lower-cased host and the path, without scheme,
query and fragment.  In a rule, ``*`` stands for any characters but ``/`` and ``**`` for any
characters; everything else stands for itself.  A rule has to match from the start to the
end of the canonical URL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Site rules as (host, path, verdict).  They hold for the host and all its subdomains,
#: for paths that start with the given one; the longest rule that fits wins.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Patterns that block a page to which no site rule applies: advertising and tracking hosts,
#: and pages without text of their own.
PATTERNS = [
    "*.ads.*/**", "*.ads.*", "*.ads-*/**", "*.ads-*", "*.adserver.*/**", "*.tracker.*/**", "*.tracking.*/**",
    "**/login", "**/login/**", "**/signup/**", "**/cart/**", "**/checkout/**", "**/wp-admin/**",
    "**.exe", "**.zip", "**.jpg", "**.png", "**.gif", "**.mp4", "**.css", "**.js",
]


def host_of(url: Column) -> Column:
    """The lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class Automaton:
    """Bit masks of a list of wildcard rules.

    Bit ``i`` of the state stands for "the rule has matched up to its character ``i``"; each
    rule starts with a bit of its own that is set before the first character.
    """

    def __init__(self, rules: list[str]):
        steps: list[tuple[bytes | None, str]] = []  # the character read on entry, and what the bit may loop on
        self.last, starts = [], []
        for rule in rules:
            starts.append(len(steps))
            steps.append((None, ""))
            pieces = rule.encode().replace(b"**", b"\x00").replace(b"*", b"\x01")
            for c in pieces:
                if c < 2:
                    steps[-1] = (steps[-1][0], "any" if c == 0 else steps[-1][1] or "inside")
                else:
                    steps.append((bytes([c]), ""))
            self.last.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.start = self._mask(starts)
        self.enter = np.stack([self._mask([i for i, (c, _) in enumerate(steps) if c == bytes([b])]) for b in range(256)])
        anywhere = [i for i, (_, loop) in enumerate(steps) if loop == "any"]
        inside = [i for i, (_, loop) in enumerate(steps) if loop]
        self.stay = np.stack([self._mask(anywhere if b == ord("/") else inside) for b in range(256)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, dtype=np.uint64)
        for i in bits:
            out[i // 64] |= np.uint64(1 << (i % 64))
        return out

    def matches(self, urls: list[bytes]) -> np.ndarray:
        """Which rules match which URLs, as a table of booleans."""
        sizes = np.array([len(u) for u in urls], dtype=np.int64)
        found = np.zeros((len(urls), self.words), dtype=np.uint64)
        order = np.argsort(-sizes, kind="stable")  # longest first: those still being read stay in front
        flat = np.frombuffer(b"".join(urls), dtype=np.uint8)
        first = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        state = np.tile(self.start, (len(urls), 1))
        for at in range(int(sizes[0]) + 1 if len(urls) else 0):
            done, going = np.searchsorted(-sizes, -at, "left"), np.searchsorted(-sizes, -at, "right")
            found[order[done:going]] = state[done:going]
            state = state[:done]
            if done:
                c = flat[first[:done] + at]
                moved = state << np.uint64(1)
                moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
                state = (moved & self.enter[c]) | (state & self.stay[c])
        last = np.array(self.last)
        return (found[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1) == 1


def _judge(sites: list[tuple[str, str, str]], patterns: list[str]) -> Callable:
    ranked = sorted(sites, key=lambda r: -len(r[0] + r[1]))
    rules = [f"*.{host}{path}**" for host, path, _ in ranked] + patterns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(rules)
        names = np.array([host + path for host, path, _ in ranked] + [None], dtype=object)
        says = np.array([verdict for *_, verdict in ranked] + [None], dtype=object)
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            hit = automaton.matches([f".{h}{p}".encode() for h, p in zip(hosts, paths)])
            site = np.where(hit[:, : len(ranked)].any(1), hit[:, : len(ranked)].argmax(1), len(ranked)) if ranked \
                else np.zeros(len(hit), dtype=int)
            other = np.where(hit[:, len(ranked) :].any(1), "block", "allow")
            verdict = np.where(site == len(ranked), other, says[site])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[site], pa.string()), pa.array(verdict, pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, sites: list[tuple[str, str, str]] = SITE_RULES, patterns: list[str] = PATTERNS) -> DataFrame:
    """A verdict for every row of ``pages(page_id, url)``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the site rule that decided, else null) and
    ``verdict`` (``allow`` or ``block``).  Without a site rule, a page is blocked if any of
    ``patterns`` matches.  A null URL or one without ``://`` has an empty host and path and is
    allowed.  Repeated rows get equal verdicts.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(_judge(sites, patterns), f"page_id {kind}, host string, path string, rule string, verdict string")
