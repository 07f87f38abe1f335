"""Allow or block URLs using glob rules, matched in parallel by a Shift-And automaton (Baeza-Yates and Gonnet).

Each position in each rule is one bit of a multi-word state vector. Each input character updates the state with one
shift and two masks, so matching is linear in URL length regardless of the number of wildcards.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.batches import bounded_slices, lengths_to_offsets
from epilake.llm.expressions import let, sanitize_text

# Approximate size limit for a batch of URLs, measured in machine words of state plus URL characters.
_WORD_BATCH_SIZE = 1 << 20

_GLOB_ITEM = re.compile(r"\\.|\*+|.", re.DOTALL)
_URL_PARTS = "://([^/?#]*)([^?#]*)"

# Percent-encodings of letters, digits and ``-._~``, equivalent to the literal characters (RFC 3986, section 2.3).
_UNRESERVED = "(?i:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


@dataclass(frozen=True)
class Rule:
    """Assigns a verdict to URLs whose concatenated host and path fully match one of the globs.

    ``?`` matches one character and ``*`` matches zero or more, both excluding ``/``. ``**`` also matches ``/``.
    A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    @classmethod
    def glob(cls, verdict: str, pattern: str) -> "Rule":
        """Create a rule from a single glob, such as ``*.example.com/**.exe``."""
        return cls(pattern, verdict, (pattern,))

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> "Rule":
        """Create a rule matching the ``path`` prefix on a host and all its subdomains."""
        escaped = re.sub(r"[\\*?]", r"\\\g<0>", host + path)
        return cls(host + path, verdict, (f"{escaped}**", f"*.{escaped}**"))


class GlobAutomaton:
    """Bit-parallel matcher that finds the first glob matching a string."""

    def __init__(self, globs: Sequence[str]) -> None:
        # Each glob has a start bit plus one bit per consumed character. A star adds a self-loop to the previous bit.
        starts = []
        ends = []
        literals = {"/": []}
        any_char = []
        self_loops = []
        slash_loops = []
        bit = -1
        for glob in globs:
            starts.append(bit := bit + 1)
            for token in _GLOB_ITEM.findall(glob):
                if token[0] == "*":
                    self_loops.append(bit)
                    slash_loops += [bit] * (len(token) > 1)
                else:
                    (
                        any_char if token == "?" else literals.setdefault(token[-1], [])
                    ).append(bit := bit + 1)
            ends.append(bit)

        self.n_words = max(bit, 0) // 64 + 1
        self._start, self._accept, self._end_bits = (
            self._mask(starts),
            self._mask(ends),
            np.array(ends),
        )
        # The transition masks have one row per literal character, plus a final row for all other characters.
        alphabet = sorted(literals)
        self._alphabet = np.array([ord(char) for char in alphabet], np.uint32)
        wildcard_mask = self._mask(any_char)
        slash_index = alphabet.index("/")
        self._advance = np.array(
            [self._mask(literals[char]) | wildcard_mask for char in alphabet]
            + [wildcard_mask]
        )
        self._stay = np.tile(self._mask(self_loops), (len(alphabet) + 1, 1))
        self._advance[slash_index], self._stay[slash_index] = self._mask(
            literals["/"]
        ), self._mask(slash_loops)

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first glob that fully matches each string, or -1 if none does."""
        lengths = np.array([len(text) for text in strings], np.int64)
        order = np.argsort(-lengths)
        matches = np.full(len(strings), -1)
        for rows in bounded_slices(
            lengths_to_offsets(lengths[order] + self.n_words), _WORD_BATCH_SIZE
        ):
            accepted = (
                self._simulate(
                    [strings[index] for index in order[rows]], lengths[order[rows]]
                )
                & self._accept
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_index)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            matches[order[rows]] = np.where(
                bits != 0, np.searchsorted(self._end_bits, lowest_set_bit), -1
            )
        return matches

    def _simulate(self, strings: Sequence[str], lengths: np.ndarray) -> np.ndarray:
        """Return each string's final state. Input must be sorted longest first so active rows form a prefix."""
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        indices = np.searchsorted(self._alphabet, code_points)
        symbols = np.where(
            self._alphabet.take(indices, mode="clip") == code_points,
            indices,
            len(self._alphabet),
        )
        starts = lengths_to_offsets(lengths)[:-1]
        states = np.tile(self._start, (len(strings), 1))
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            active = states[:n_active]
            symbol = symbols[starts[:n_active] + step]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._advance[symbol] | active & self._stay[symbol]
        return states

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        flags = np.zeros(64 * self.n_words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased authority (from the first ``://`` to ``/``, ``?`` or ``#``), or an empty string."""
    return _lower_ascii(F.regexp_extract(sanitize_text(url), _URL_PARTS, 1))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment, or an empty string if there is none."""
    return F.regexp_extract(sanitize_text(url), _URL_PARTS, 2)


def resolved_host(url: Column) -> Column:
    """Normalise the host by removing user info, port and trailing dot, and decoding unreserved characters."""
    host = F.regexp_replace(F.substring_index(url_host(url), "@", -1), r":[0-9]*\z", "")
    return _lower_ascii(F.regexp_replace(_decode_unreserved(host), r"\.\z", ""))


def resolved_path(url: Column) -> Column:
    """Normalise the path by decoding unreserved characters, resolving dot segments and collapsing repeated slashes."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    def build_path(segments: Column) -> Column:
        trailing_slash = F.when(
            F.element_at(segments, -1).isin("", ".", ".."), "/"
        ).otherwise("")
        return F.concat(
            F.array_join(F.aggregate(segments, F.array(F.lit("")), apply_segment), "/"),
            trailing_slash,
        )

    return F.when(
        url.contains("://"),
        let(F.split(_decode_unreserved(url_path(url)), "/"), build_path),
    ).otherwise("")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    resolve: bool = True,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the name of the matching ``rule``, and its ``verdict``.

    The host and path are normalised first, so ``me@example.com:80/a/../%65n/`` matches rules for ``example.com/en/``.
    If ``resolve`` is false they are matched as written, except that the host is lowercased.

    The rule with the longest name takes precedence, with ties broken by input order. If none matches, the rule is null
    and the verdict is ``default``. A null URL, or one without ``://``, has an empty host and path. URLs are never
    truncated. Rows are classified independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with these four names are replaced; all others are preserved.
    """
    ranked = [
        (glob, rule)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
        for glob in rule.globs
    ]
    automaton = GlobAutomaton([glob for glob, _ in ranked])
    names = pa.array([None, *(rule.name for _, rule in ranked)], pa.string())
    verdicts = pa.array([default, *(rule.verdict for _, rule in ranked)])

    @F.arrow_udf("struct<rule string, verdict string>")
    def match_rules(host_paths: pa.Array) -> pa.Array:
        indices = automaton.first_match(host_paths.to_pylist()) + 1
        return pa.StructArray.from_arrays(
            [names.take(indices), verdicts.take(indices)], ["rule", "verdict"]
        )

    rule_match = match_rules(F.concat("host", "path"))
    get_host, get_path = (
        (resolved_host, resolved_path) if resolve else (url_host, url_path)
    )
    parsed = pages.withColumns(
        {"host": get_host(F.col("url")), "path": get_path(F.col("url"))}
    )
    return parsed.withColumns(
        {"rule": rule_match["rule"], "verdict": rule_match["verdict"]}
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _decode_unreserved(text: Column) -> Column:
    """Percent-decode unreserved characters only. Other escapes are double-encoded first so they are preserved."""
    escaped = F.regexp_replace(text, f"%(?!{_UNRESERVED})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
