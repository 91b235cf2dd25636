"""Which web pages to take, judged by their address alone.

Two kinds of rules decide. Site rules name a host and a path and hold for everything below both.
Pattern rules, in the notation of public filter lists, look for telling parts anywhere in an address:

    *     any characters              ||    start of the host or of one of its labels
    ^     a separator or the end      |     start or end of the address
    @@    at the start: allows what other patterns block

Running thousands of regular expressions on every address would be slow. So each pattern is filed
under the rarest of its literal tokens, as counted over all addresses. An address looks up its own
tokens, and only the patterns found there are run.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = re.compile(r"[a-z0-9]+")
MOST_RULE_CHARS = 64 << 20   # patterns are sent to every task, so their size is checked
ALLOW, BLOCK = "allow", "block"

# Addresses that rarely hold text worth learning from: adverts and trackers, adult and gambling sites,
# pill, loan and link spam, and pages that only serve a visitor's session.
PATTERNS = (
    "||ads.", "||ads-", "-ads.", "||adserver.", "/adserver/", "||track.", "||tracker.", "||tracking.", "-track.", "-tracker.", "-tracking.",
    "||adult.", "||adult-", "-adult.", "||porn.", "||porn-", "-porn.", "||xxx.", "||xxx-", "-xxx.", "||escort-", "-escorts.",
    "||casino.", "||casino-", "-casino.", "-casinos.", "||poker-", "-poker.", "||betting.", "||betting-", "-betting.", "-bets.", "-slots.",
    "||pills-", "-pills.", "||viagra.", "||viagra-", "-viagra.", "-pharmacy.", "||payday-", "-payday.", "-loans.", "-replica.",
    "||spam.", "||spam-", "-spam.", "||link-farm.",
    "/login^", "/signin^", "/logout^", "/register^", "/cart^", "/checkout^", "/wp-admin^", "/cgi-bin^",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case, and the path after it.

    Both are empty for a null address or one without ``://``.
    """
    whole = r"://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, whole, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def site_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest fitting rule of (verdict, host, path) as a struct of ``rule`` and ``verdict``; null if none fits."""
    fits = lambda site, below: ((host == site) | host.endswith("." + site)) & path.startswith(below)
    rules = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    if not rules:
        return F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*[F.when(fits(site, below), F.struct(F.lit(site + below).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, site, below in rules])


def expression(pattern: str) -> str:
    """The regular expression of a pattern (without its leading ``@@``), for addresses in lower case."""
    body, before, after = pattern.lower(), "", ""
    if body.startswith("||"):
        body, before = body[2:], r"^[^/?#]*?://(?:[^/?#]*\.)?"
    elif body.startswith("|"):
        body, before = body[1:], "^"
    if body.endswith("|"):
        body, after = body[:-1], r"\Z"
    signs = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|\Z)"}
    return before + "".join(signs.get(c) or re.escape(c) for c in body) + after


def literal_tokens(pattern: str) -> set[str]:
    """Tokens that every address fitting the pattern holds whole: no wildcard or open end touches them."""
    body = pattern.lower().removeprefix("@@")
    starts, ends = body.startswith("|"), body.endswith("|")
    body = body.strip("|")
    closed = lambda k, anchored: anchored if k in (-1, len(body)) else body[k] != "*"
    return {m[0] for m in TOKEN.finditer(body) if closed(m.start() - 1, starts) and closed(m.end(), ends)}


def token_counts(urls: Column, rows: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many addresses each of ``tokens`` occurs. No more numbers than tokens reach the driver."""
    if not tokens:
        return {}
    held = F.array_distinct(F.regexp_extract_all(F.translate(urls, UPPER, LOWER), F.lit(TOKEN.pattern), 0))
    wanted = rows.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    seen = rows.select(F.explode(held).alias("token")).join(F.broadcast(wanted), "token").groupBy("token").count()
    return {r["token"]: r["count"] for r in seen.collect()}


def pattern_index(patterns: Iterable[str], counts: dict[str, int]) -> dict[str | None, list[tuple[str, str]]]:
    """Expressions and verdicts under each pattern's rarest token; under None those that every address must try."""
    index: dict[str | None, list[tuple[str, str]]] = {}
    for pattern in patterns:
        rarest = min(literal_tokens(pattern), key=lambda t: (counts.get(t, 0), -len(t), t), default=None)
        verdict = ALLOW if pattern.startswith("@@") else BLOCK
        index.setdefault(rarest, []).append((expression(pattern.removeprefix("@@")), verdict))
    return index


def _judge(index: dict[str | None, list[tuple[str, str]]]):
    def run(urls: pa.Array) -> pa.Array:
        ready = {token: [(re.compile(e, re.DOTALL), verdict) for e, verdict in rules] for token, rules in index.items()}
        out = []
        for url in urls.to_pylist():
            if url is None:
                out.append(None)
                continue
            found = {verdict for token in {None, *TOKEN.findall(url)} if token in ready
                     for rule, verdict in ready[token] if rule.search(url)}
            out.append(ALLOW if ALLOW in found or not found else BLOCK)
        return pa.array(out, pa.string())
    return run


def judge_urls(pages: DataFrame, sites: Iterable[tuple[str, str, str]] = (), patterns: Iterable[str] = PATTERNS,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    ``sites`` is a short list of (verdict, host, path). The longest one that fits decides and is named in
    ``rule``. Elsewhere ``rule`` is null and the patterns decide; what no pattern blocks is allowed, as is a
    null or empty address. Upper and lower case A-Z are alike in hosts and to patterns, not in the paths of
    ``sites``. Columns of the four names are replaced.
    """
    patterns = list(dict.fromkeys(patterns))
    if sum(map(len, patterns)) > MOST_RULE_CHARS:
        raise ValueError(f"patterns of more than {MOST_RULE_CHARS} characters do not fit into every task")
    address = F.col(url).cast("string")
    index = pattern_index(patterns, token_counts(address, pages, set().union(*map(literal_tokens, patterns))))
    host, path = host_and_path(address)
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(*rest, host.alias("host"), path.alias("path"), F.translate(address, UPPER, LOWER).alias("_url"))
    rows = rows.withColumn("_site", site_rule(F.col("host"), F.col("path"), sites))
    undecided = F.when(F.col("_site").isNull(), F.col("_url"))
    rows = rows.withColumn("_found", F.arrow_udf(_judge(index), "string")(undecided))
    return rows.select(*rest, "host", "path", F.col("_site.rule").alias("rule"),
                       F.coalesce("_site.verdict", "_found", F.lit(ALLOW)).alias("verdict"))
