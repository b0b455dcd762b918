"""Allow or block URLs using glob rules compiled into a single bit-parallel automaton.

The automaton implements Shift-And (Baeza-Yates and Gonnet, 1992) over as many 64-bit words as the
rules need, with a self-loop on every state that precedes ``*`` or ``**``. Matching requires no
shuffle and never backtracks.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.llm.columns import map_blocks, lengths_to_offsets, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PORT_PATTERN = re.compile(r":[0-9]*\Z")
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)

# Maximum number of 64-bit state words per task (URL count times automaton width).
_STATE_WORDS = 2**18


@dataclass(frozen=True)
class UrlRule:
    r"""An allow or block rule for URLs whose concatenated host and path match one of ``globs``.

    In a glob, ``**`` matches any sequence of characters, ``*`` any sequence without ``/``, and
    ``?`` any single character except ``/``. A ``\`` escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def site_rules(*sites: tuple[str, str, str]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) tuples, sorted longest first.

    Each rule matches URLs on its host or any subdomain that have the given path prefix.
    """
    rules = []
    for verdict, host, path in sites:
        escaped_site = re.sub(r"[*?\\]", r"\\\g<0>", host.lower() + path)
        suffixes = ["**"] if path else ["", "/**"]
        globs = tuple(
            f"{prefix}{escaped_site}{suffix}"
            for prefix in ("", "*.")
            for suffix in suffixes
        )
        rules.append(UrlRule(host + path, verdict, globs))
    return sorted(rules, key=lambda rule: -len(rule.name))


# Blocked host keywords by category, and extensions of non-text files.
_HOST_WORDS = {
    "adult": ("adult", "escort", "porn", "xxx"),
    "gambling": ("bets", "betting", "casino", "poker"),
    "spam": ("ads", "pills", "spam", "viagra"),
}
_BINARY_EXTENSIONS = (
    "apk",
    "dmg",
    "exe",
    "gif",
    "iso",
    "jpg",
    "mp3",
    "mp4",
    "png",
    "zip",
)


def _host_word_globs(words: Sequence[str]) -> tuple[str, ...]:
    """Build globs for dot- or hyphen-delimited host words, so "ads" does not match "roads"."""
    return tuple(
        f"{prefix}{word}{delimiter}**"
        for word in words
        for prefix in ("", "*.", "*-")
        for delimiter in ".-"
    )


BLOCKLIST_RULES = (
    *[
        UrlRule(name, BLOCK, _host_word_globs(words))
        for name, words in _HOST_WORDS.items()
    ],
    UrlRule(
        "binary", BLOCK, tuple(f"*/**.{extension}" for extension in _BINARY_EXTENSIONS)
    ),
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def canonicalize_url(host_and_path: str) -> str:
    """Normalize a host and path so that equivalent URLs cannot bypass a rule.

    Lowercases the host and strips its user info, port, and leading and trailing dots. Decodes
    percent-escapes. Ensures the path starts with a slash, drops empty segments, and resolves
    ``.`` and ``..``. An empty string is returned unchanged.
    """
    if not host_and_path:
        return ""
    authority, _, path = host_and_path.partition("/")
    host = unquote(_PORT_PATTERN.sub("", authority.rpartition("@")[2])).replace(
        "/", "%2f"
    )
    segments, resolved = unquote(path).split("/"), []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved.append("")
    return "/".join([host.lower().strip("."), *resolved])


class GlobAutomaton:
    """A matcher that packs globs into a bit vector: a start state each, plus one per character."""

    def __init__(self, globs: Sequence[str]):
        # Symbol 0 is reserved for characters that do not appear in any glob.
        alphabet = sorted({"/", *"".join(globs)})
        char_to_symbol = {char: symbol for symbol, char in enumerate(alphabet, 1)}
        all_symbols = np.arange(len(alphabet) + 1)
        non_slash_symbols = np.delete(all_symbols, char_to_symbol["/"])
        wildcards = {"**": all_symbols, "*": non_slash_symbols, "?": non_slash_symbols}

        num_words = sum(len(glob) + 1 for glob in globs) // 64 + 1
        self._code_points = np.array([ord(char) for char in alphabet], np.uint32)
        self._enters, self._stays = np.zeros(
            (2, len(all_symbols), num_words), np.uint64
        )
        self._starts, self._accepts = np.zeros((2, num_words), np.uint64)
        self._glob_ending_at = np.full(num_words * 64, -1)

        def set_state_bit(
            masks: np.ndarray, state: int, *symbols: np.ndarray | int
        ) -> None:
            masks[(*symbols, state // 64)] |= np.uint64(1 << state % 64)

        state = 0
        for glob_index, glob in enumerate(globs):
            set_state_bit(self._starts, state)
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                if token in ("*", "**"):
                    set_state_bit(self._stays, state, wildcards[token])
                else:
                    state += 1
                    set_state_bit(
                        self._enters,
                        state,
                        wildcards.get(token, char_to_symbol[token[-1]]),
                    )
            set_state_bit(self._accepts, state)
            self._glob_ending_at[state] = glob_index
            state += 1

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        lengths = np.array([len(text) for text in texts], np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = np.searchsorted(self._code_points, code_points, "right")
        symbols[self._code_points[symbols - 1] != code_points] = 0

        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(_STATE_WORDS // len(self._starts), 1)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(symbols, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan texts in lockstep and return their final states. ``lengths`` must be descending."""
        states = np.tile(self._starts, (len(offsets), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, num_active in enumerate(active_counts):
            active_states = states[:num_active]
            symbol = symbols[offsets[:num_active] + position]
            # No symbol transitions into a start state, so bits cannot carry over between globs.
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states[:] = (shifted & self._enters[symbol]) | (
                active_states & self._stays[symbol]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepts
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_set_bit = np.bitwise_count(~bits & (bits - 1)) % 64
        return np.where(
            bits != 0, self._glob_ending_at[word_index * 64 + lowest_set_bit], -1
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: str = ALLOW,
    url: str = "url",
    canonical: bool = True,
) -> DataFrame:
    """Classify each ``url`` using the first of ``rules`` that matches its host and path.

    If ``canonical`` is true, the host and path are normalized with ``canonicalize_url`` first.

    Adds or replaces ``host`` and ``path`` (before canonicalization), ``judged_as`` (the text used
    for matching), ``rule`` (the rule name, or null if none matches) and ``verdict`` (``default`` if
    none matches). A URL that is null or has no ``://`` gets an empty host and path. Rows are
    matched independently and URLs are never truncated. Empty input produces empty output.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    rule_names = pa.array(
        [rule.name for rule in rules for _ in rule.globs], pa.string()
    )
    verdicts = pa.array(
        [rule.verdict for rule in rules for _ in rule.globs], pa.string()
    )

    def classify_urls(raw_urls: pa.Array) -> dict:
        texts = [
            canonicalize_url(text) if canonical else text
            for text in raw_urls.to_pylist()
        ]
        matches = automaton.first_matches(texts)
        glob_indices = pa.array(matches, mask=matches < 0)
        return {
            "judged_as": pa.array(texts, pa.string()),
            "rule": rule_names.take(glob_indices),
            "verdict": pc.fill_null(verdicts.take(glob_indices), default),
        }

    parsed_pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    result_schema = "judged_as string, rule string, verdict string"
    return with_struct_fields(
        parsed_pages, map_blocks(F.concat("host", "path"), classify_urls, result_schema)
    )
