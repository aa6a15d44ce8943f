"""URL filters: pattern rules found through the rarest literal token they need.

Every rule is filed under one of the tokens a URL must hold to match it, the one that
the fewest URLs hold. A URL's tokens fetch the rules filed under them, and only those
rules run their regular expression, so the work per URL follows its few candidates
rather than the number of rules.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_GAP = "[^a-z0-9]+"


class UrlRule(NamedTuple):
    """``pattern`` is searched in host + path; ``tokens`` are whole lower-case tokens
    that every match holds. Rules of the ``listed`` kind go before the others."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool


def address_rule(rule: str, verdict: str) -> UrlRule:
    """``host/path``: fits the host and its subdomains where the URL's path starts with
    the rule's path."""
    host, slash, path = rule.partition("/")
    quoted = re.sub(r"([^A-Za-z0-9/])", r"\\\1", f"{host}{slash}{path}")
    # The last token of a path may go on in the URL, so it can't be looked up.
    whole = (f"{host}/{path}" if slash else host).lower()
    tokens = re.split(_TOKEN_GAP, whole)
    ends_open = slash and path and re.fullmatch("[a-z0-9]", whole[-1])
    tokens = tokens[:-1] if ends_open else tokens
    return UrlRule(rule, verdict, f"^(?:[^/]*\\.)?{quoted}{'' if slash else '(?:/|$)'}",
                   tuple(t for t in tokens if t), True)


def page_rule(page: str, verdict: str) -> UrlRule:
    """Fits the page ``page`` at the top of any site, such as ``/user/login``, and what lies below it."""
    return UrlRule(page, verdict, f"(?i)^[^/]*/{re.escape(page)}(?:/|$)", tuple(re.split(_TOKEN_GAP, page.lower())), False)


ADDRESS_RULES = (
    address_rule("net/", "block"),
    address_rule("example.net/en/", "allow"),
    address_rule("example.com/de/", "block"),
    address_rule("org/fr/", "allow"),
)


def site_rule(word: str, verdict: str) -> UrlRule:
    """Fits every URL with ``word`` as a whole token of its host, or at the top of its path."""
    w = re.escape(word)
    return UrlRule(word, verdict, f"(?i)^[^/]*(?:(?<![a-z0-9]){w}(?![a-z0-9])|/{w}(?:/|$))", (word.lower(),), False)


def service_rule(word: str, verdict: str) -> UrlRule:
    """Fits hosts that serve a site as its ``word``, like ``ad.paper.test``, or are named for it,
    like ``go-track.test``. A site called just ``word`` may be about anything."""
    w = re.escape(word)
    return UrlRule(word, verdict, f"(?i)^(?:[^/]*\\.)?(?:[^./]*[^a-z0-9./]{w}\\.|{w}\\.[^./]+\\.)", (word.lower(),), False)


#: Gambling, advertising and tracking. Words with other meanings count only in names of services.
SITE_RULES = (
    *(site_rule(w, "block") for w in (
        "casino", "casinos", "poker", "roulette", "blackjack", "jackpot", "jackpots", "gambling", "betting",
        "sportsbook", "bookmaker", "bookmakers", "ads", "adserver", "adservice", "adclick", "popunder")),
    *(service_rule(w, "block") for w in (
        "bets", "slots", "bingo", "lottery", "lotto", "wager", "ad", "advert", "adverts", "advertising", "banners",
        "track", "tracker", "trackers", "tracking", "pixel", "beacon", "telemetry", "metrics", "analytics")),
    # Names that run words together have no token to look up.
    UrlRule("gambling name", "block", "(?i)^[^/]*(?:casino|sportsbook|jackpot|roulette|blackjack)", (), False),
)
#: Pages that hold forms or private views rather than text.
PAGE_RULES = tuple(page_rule(f"{folder}{w}", "block") for folder in ("", "account/", "user/", "users/")
                   for w in ("login", "signin", "signup", "logout", "checkout", "cart"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both are
    empty for null and for text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, F.substring(text, at + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def _tokens(address: Column) -> Column:
    """Distinct tokens, and the empty one, under which rules without tokens are filed."""
    return F.array_distinct(F.concat(F.split(F.lower(address), _TOKEN_GAP), F.array(F.lit(""))))


def file_rules(rules: tuple[UrlRule, ...], addresses: DataFrame) -> DataFrame:
    """The rules with the ``token`` each is filed under. ``addresses`` has one column,
    ``address``; only tokens that some rule needs are counted."""
    spark = addresses.sparkSession
    needs = spark.createDataFrame(
        [(i, *r[:3], r.listed, list(r.tokens) or [""]) for i, r in enumerate(rules)],
        "id int, name string, verdict string, pattern string, listed boolean, tokens array<string>")
    wanted = F.broadcast(needs.select(F.explode("tokens").alias("token")).distinct())
    seen = addresses.select(F.explode(_tokens(F.col("address"))).alias("token")).join(
        wanted, "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return needs.withColumn("token", F.explode("tokens")).join(seen, "token", "left").groupBy(
        "id", "name", "verdict", "pattern", "listed").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.col("token")))["token"].alias("token"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = ADDRESS_RULES + PAGE_RULES + SITE_RULES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): ``page_id``, ``host``, ``path``,
    ``rule`` (the listed rule that decides, else null), ``verdict`` and ``reason``
    (the name of whichever rule decides).

    The longest listed rule that fits wins, then the longest other rule, and a URL
    that nothing fits is allowed. Null and malformed URLs have empty parts and are
    allowed unless a rule fits an empty address. Rows that repeat, or lack a page_id,
    are judged one by one; other columns are ignored; an empty table gives an empty
    result. The rules are sent to every task: they come from the caller's memory and
    so have a bounded size.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_row", F.monotonically_increasing_id())
    address = F.concat("host", "path")
    index = F.broadcast(file_rules(rules, parts.select(address.alias("address"))))
    tried = parts.withColumn("token", F.explode(_tokens(address))).join(index.select(
        "token", "name", "verdict", "pattern", "listed"), "token", "left")
    fits = F.expr("concat(host, path) RLIKE pattern")
    best = F.max(F.when(fits, F.struct(
        "listed", F.length("name").alias("length"), "name", "verdict")))
    judged = tried.groupBy("_row", "page_id", "host", "path").agg(best.alias("best"))
    return judged.select("page_id", "host", "path", F.when(F.col("best")["listed"], F.col("best")["name"]).alias("rule"),
                         F.coalesce(F.col("best")["verdict"], F.lit("allow")).alias("verdict"),
                         F.col("best")["name"].alias("reason"))
