"""Allow or block page addresses by site rules and by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over an address. A term
counts only as a whole word. One strict term blocks an address, and so do several different soft
ones, which are harmless alone. Where a site rule fits, it decides instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_documents

# Words that mark an unwanted page on their own.
STRICT_TERMS = ("camgirls", "escorts", "hentai", "milf", "nudes", "porn", "porno", "sexcam", "viagra", "warez", "xxx")
# Words of adult, gambling, pharmacy, advertising and spam sites that ordinary pages use too.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "betting", "bonus", "casino", "cheap", "cracked", "dating", "erotic", "farm", "free", "gambling", "hot",
              "jackpot", "keygen", "lottery", "meds", "nude", "pills", "poker", "pharmacy", "sex", "sexy", "slots", "spam", "track", "win", "x")
SOFT_LIMIT = 2
# (verdict, host, path): which parts of which sites to take.
SITE_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in (*soft, *strict):
        automaton.add_word(term.lower(), (term.lower(), term in strict))
    automaton.make_automaton()
    return automaton


def terms_in(address: str, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> tuple[set[str], set[str]]:
    """The different strict and soft terms that stand in `address` as whole words: no letter or digit touches them."""
    text = address.lower()
    found: tuple[set[str], set[str]] = (set(), set())
    if strict or soft:
        for last, (term, is_strict) in _automaton(strict, soft).iter(text):
            first = last - len(term) + 1
            if not (first and text[first - 1].isalnum()) and not text[last + 1:last + 2].isalnum():
                found[0 if is_strict else 1].add(term)
    return found


def _longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]], value: int | None = None) -> Column:
    """The longest fitting rule as text, or its verdict; among equally long ones the longer host goes first."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        out = F.when(fits, rule[1] + rule[2] if value is None else rule[value]).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = SITE_RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """page_id, host, path, rule, verdict and the terms found, for every row of `pages`.

    `rules` is a short list of (verdict, host, path); a rule holds for its host and all subdomains
    where the address's path starts with its own. The longest fitting one decides. Otherwise terms in
    host and path do; the query string doesn't count, as it often names campaigns or searches. A null
    address and one without `://` have an empty host and path, which nothing blocks. Repeated rows each
    give a row, an empty table gives none, and other columns are ignored.
    """
    @F.pandas_udf("struct<strict_terms: array<string>, soft_terms: array<string>>")
    def terms(addresses: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in addresses:
            found = [terms_in(address, strict, soft) for address in series]
            yield pd.DataFrame({"strict_terms": [sorted(own) for own, _ in found], "soft_terms": [sorted(own) for _, own in found]})

    url = F.coalesce(F.col("url"), F.lit(""))
    parts = pages.select("page_id", F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1).alias("host"),
                         F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = parts.withColumn("host", host).withColumn("terms", terms(F.concat("host", "path"))).select("page_id", "host", "path", "terms.*")
    by_terms = F.when((F.size("strict_terms") > 0) | (F.size("soft_terms") >= soft_limit), "block").otherwise("allow")
    return found.select("page_id", "host", "path", _longest_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                        F.coalesce(_longest_rule(F.col("host"), F.col("path"), rules, 0), by_terms).alias("verdict"), "strict_terms", "soft_terms")


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on every address of the `pages` table."""
    return judge_urls(read_documents(spark, root, "pages"))
