"""Judge URLs by wildcard rules, all at once.

Every rule becomes one or two glob patterns over the canonical URL (lower-case host, then
path).  All patterns together are one automaton whose states are bits, packed into 64-bit
words: a Shift-And step moves every state of every pattern over one character of every URL
of a batch.  The work is a few machine operations a character, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_batches

ALLOW, BLOCK = "allow", "block"

# Host and path prefixes with their verdicts; each holds for the host and its subdomains.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Words that mark a host as junk where they are a whole part of its name, between dots, hyphens
# and the ends.  Within longer words many of them are harmless ("specialist", "adulthood").
JUNK_WORDS = (
    # gambling
    "bet bets bookie bookies bingo lotto slot slots baccarat craps "
    # pornography and escorts
    "adult adults sex sexy xxx porn nude nudes milf hentai erotic erotica escort escorts camgirl camgirls webcams hookup hookups "
    # medicines sold without a prescription
    "pills pill cialis levitra sildenafil tadalafil xanax valium tramadol ambien phentermine oxycontin steroids "
    # advertising and tracking
    "ad ads adv advert adverts adserver adservers adservice adsystem adclick adtrack adtracker popads popunder "
    "banners tracking clicktrack clicktracker trackers retargeting telemetry "
    # spam
    "spam spammer spammers warez"
).split()

# Globs for hosts with such names in any place.
JUNK_NAMES = (
    "*casino*", "*gambling*", "*poker*", "*roulette*", "*blackjack*", "*jackpot*", "*betting*", "*sportsbet*", "*sportsbook*", "*bet365*",
    "*freebet*", "*freespins*", "*free-spins*", "*onlineslots*",
    "*porn.*", "*porn-*", "*porno*", "*pornhub*", "*porntube*", "*pornstar*", "*pornvid*", "*xvideo*", "*xxxvid*", "*sexcam*", "*livesex*",
    "*freesex*", "*sexchat*", "*adultdating*", "*adultvideo*",
    "*viagra*", "*cheap*pill*", "*cheapmeds*", "*cheap-meds*", "*cheap*pharm*", "*discount*pharm*", "*canad*pharm*",
    "*online*pharm*", "*pharm*online*", "*buy*pills*", "*dietpill*", "*-rx.*", "*rxpharm*",
    "*doubleclick*", "*googlesyndication*", "*adserver*", "*adservice*", "*pixel-track*", "*track-pixel*", "*trackingpixel*", "*click-track*",
    "*web-track*", "*linkfarm*", "*link-farm*",
)


def word_globs(words: Iterable[str]) -> list[str]:
    """Globs for hosts that have one of ``words`` between dots, hyphens and the ends."""
    return [f"{before}{word}{after}" for word in words for before in ("", "*.", "*-") for after in ("", ".*", "-*")]


# Globs for what no site rule covers: hosts that sell or track rather than inform.  One without
# "/" is matched with the host alone, any other with host and path.  "*" stands for any
# characters but "/", "**" for any characters.
BLOCKED_GLOBS = (*word_globs(JUNK_WORDS), *JUNK_NAMES)


class GlobAutomaton:
    """Bit-parallel matching of many glob patterns against whole strings."""

    def __init__(self, patterns: list[str]):
        steps: list[tuple[int, int]] = []  # (state reached, byte that leads there)
        loops: list[tuple[int, bool]] = []  # (state with a star, whether it also takes "/")
        starts, self.final = [], []
        state = -1
        for pattern in patterns:
            state += 1
            starts.append(state)
            data = pattern.encode()
            i = 0
            while i < len(data):
                if data[i : i + 1] == b"*":
                    both = data[i : i + 2] == b"**"
                    loops.append((state, both))
                    i += 1 + both
                else:
                    state += 1
                    steps.append((state, data[i]))
                    i += 1
            self.final.append(state)
        words = state // 64 + 1
        self.start = np.zeros(words, np.uint64)
        self.move = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        bit = lambda s: np.uint64(1 << (s % 64))
        for s in starts:
            self.start[s // 64] |= bit(s)
        for s, byte in steps:
            self.move[byte, s // 64] |= bit(s)
        for s, slash in loops:
            self.stay[:, s // 64] |= bit(s)
            if not slash:
                # A later "**" at the same state would be the same bit, so patterns don't mix them.
                self.stay[ord("/"), s // 64] &= ~bit(s)

    def match(self, strings: list[bytes]) -> np.ndarray:
        """A row for each string, a column for each pattern: whether it matches."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(strings), np.uint8)
        states = np.tile(self.start, (len(strings), 1))
        longest_first = sizes[order]
        one, top = np.uint64(1), np.uint64(63)
        for i in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-longest_first, -i, side="left"))  # strings longer than i
            now, byte = states[:n], data[starts[:n] + i]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            states[:n] = moved & self.move[byte] | now & self.stay[byte]
        out = np.empty((len(strings), len(self.final)), bool)
        final = np.array(self.final, np.int64)
        out[order] = (states[:, final // 64] >> (final % 64).astype(np.uint64) & one).astype(bool)
        return out


def canonical_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no "://"."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def judge_urls(
    df: DataFrame,
    rules: dict[str, str] = SITE_RULES,
    blocked: tuple[str, ...] = BLOCKED_GLOBS,
    url: str = "url",
    key: str = "page_id",
) -> DataFrame:
    """``key``, host, path, rule and verdict of every row of ``df``.

    The longest rule that fits decides (of equally long ones, a blocking one).  Where none
    fits, ``rule`` is null and the verdict is "block" if one of the ``blocked`` globs matches,
    else "allow"; so a null or malformed URL is allowed.  Repeated rows each give a row.
    """
    names = sorted(rules, key=lambda r: (-len(r), rules[r] != BLOCK, r))
    patterns = [p for r in names for p in (f"{r}**", f"*.{r}**")] + [g for g in blocked if "/" in g]
    host_patterns = [g for g in blocked if "/" not in g]

    def junk_hosts(hosts: pa.Array) -> np.ndarray:
        """Whether each host matches a glob; every different host is looked at once."""
        # Neither a user's name nor a port is part of the host's name.
        coded = pc.replace_substring_regex(hosts, r"^.*@|\.?(:[0-9]*)?$", "").dictionary_encode()
        found = GlobAutomaton(host_patterns).match(coded.dictionary.cast(pa.binary()).to_pylist()).any(axis=1)
        return found[coded.indices.to_numpy()]

    def run(part: pa.RecordBatch) -> dict:
        strings = [a + b for a, b in zip(part["host"].cast(pa.binary()).to_pylist(), part["path"].cast(pa.binary()).to_pylist())]
        fits = GlobAutomaton(patterns).match(strings)
        general = fits[:, 2 * len(names) :].any(axis=1)
        if host_patterns:
            general |= junk_hosts(part["host"])
        by_rule = fits[:, : 2 * len(names)].reshape(len(strings), len(names), 2).any(axis=2)
        first = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1), -1).tolist() if names else [-1] * len(strings)
        return {
            "key": part["key"],
            "host": part["host"],
            "path": part["path"],
            "rule": [names[i] if i >= 0 else None for i in first],
            "verdict": [rules[names[i]] if i >= 0 else BLOCK if g else ALLOW for i, g in zip(first, general)],
        }

    host, path = canonical_url(F.col(url))
    rows = df.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    kind = df.schema[key].dataType.simpleString()
    return map_batches(rows, f"key {kind}, host string, path string, rule string, verdict string", run, "path").withColumnRenamed(
        "key", key
    )
