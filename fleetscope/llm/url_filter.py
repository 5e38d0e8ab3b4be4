"""Judging web pages by their URLs: rules for whole sites, and a weighted vocabulary for the rest.

A vocabulary holds strict terms, one of which is enough to reject a page, and soft terms,
which reject it only together. One automaton (Aho-Corasick) finds all of them in a single
pass over a URL, however many there are. A term counts only where it stands alone between
characters that are neither letters nor digits, so that "sussex" holds no term.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

ALLOW, BLOCK = "allow", "block"

#: Words that mark a site as pornographic or as illegal trade by themselves.
STRICT_TERMS = frozenset("bestiality camgirls cialis hentai hookers milf porn porno pornhub viagra webcamsex xxx xvideos".split())
#: Words that are common on such sites, and on gambling and spam sites, but stand elsewhere too.
SOFT_TERMS = frozenset(
    "ads adult affiliate bet betting bonus casino cheap click dating deals discount download escort farm free gambling jackpot live loans lottery "
    "naked nude pharmacy pills poker prize replica seo sex sexy singles slots spam torrent warez win winner".split()
)


class SiteRule(NamedTuple):
    """A verdict on every URL of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Vocabulary:
    strict: frozenset[str] = STRICT_TERMS
    soft: frozenset[str] = SOFT_TERMS
    #: How many different soft terms reject a URL.
    least_soft: int = 2

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in self.strict | self.soft:
            found.add_word(term.lower(), term.lower())
        if len(found):
            found.make_automaton()
        return found


_HOST_AND_PATH = re.compile(r"([^/?#]*)([^?#]*)")
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, with A-Z in lower case, and the path; both empty without "://"."""
    _, mark, rest = (url or "").partition("://")
    host, path = _HOST_AND_PATH.match(rest).groups() if mark else ("", "")
    return host.translate(_ASCII_LOWER), path


class _Sites:
    """Site rules, found by the host's endings."""

    def __init__(self, rules: Iterable[SiteRule]):
        self.by_host: dict[str, list[SiteRule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host.lower(), []).append(rule)
        self.longest = max(map(len, self.by_host), default=0)

    def rule(self, host: str, path: str) -> SiteRule | None:
        fits, at = [], 0
        if len(host) > self.longest:  # endings longer than every rule's host needn't be looked up
            at = host.find(".", len(host) - self.longest - 1) + 1 or len(host)
        while True:
            fits += [rule for rule in self.by_host.get(host[at:], ()) if path.startswith(rule.path)]
            if not (at := host.find(".", at) + 1):
                return max(fits, key=lambda rule: (len(rule.host) + len(rule.path), len(rule.host), rule.verdict), default=None)


def terms_in(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    """The vocabulary's terms that stand alone in a URL; letter case and percent encoding don't matter."""
    text = unquote(url).lower()
    found = set()
    for last, term in automaton.iter(text) if len(automaton) else ():
        before, after = last - len(term), last + 1
        if not (before >= 0 and text[before].isalnum()) and not (after < len(text) and text[after].isalnum()):
            found.add(term)
    return found


def judge_urls(pages: DataFrame, *, rules: Iterable[SiteRule] = (), vocabulary: Vocabulary | None = None, url: str = "url") -> DataFrame:
    """`pages` with host, path, rule, verdict, strict_terms and soft_terms, which replace columns of those names.

    The longest rule (host and path together) that fits a URL decides; `rule` shows it, or
    is null. Without one, the verdict is "block" if the URL holds a strict term or
    `vocabulary.least_soft` different soft terms, and "allow" otherwise. The terms found
    are listed in any case. Null and empty URLs have no host, path or terms, and are
    allowed. Repeated rows get the same verdict; an empty table gives an empty result.
    Rules and vocabulary go to every task and should be lists that people can maintain.
    """
    rules, vocabulary = list(rules), vocabulary or Vocabulary()
    made = {"host": pa.string(), "path": pa.string(), "rule": pa.string(), "verdict": pa.string(), "strict_terms": pa.list_(pa.string()), "soft_terms": pa.list_(pa.string())}
    others = [c for c in pages.columns if c not in made]
    strict, soft = ({term.lower() for term in terms} for terms in (vocabulary.strict, vocabulary.soft))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites, automaton = _Sites(rules), vocabulary.automaton()
        for batch in batches:
            rows = []
            for value in batch[url].to_pylist():
                host, path = host_and_path(value)
                rule, terms = sites.rule(host, path), terms_in(value or "", automaton)
                rejected = bool(terms & strict) or len(terms & soft) >= vocabulary.least_soft
                verdict = rule.verdict if rule else BLOCK if rejected else ALLOW
                rows.append((host, path, rule and rule.host + rule.path, verdict, sorted(terms & strict), sorted(terms & soft)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(made)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), *(pa.array(c, t) for c, t in zip(columns, made.values(), strict=True))], [*others, *made])

    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others]
    return pages.select(*others).mapInArrow(judge, ", ".join([*fields, "host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"]))
