"""Decide by its address whether a web page is wanted.

Rules come first. A rule is a host and the start of a path, such as
``example.com/en/``; it holds for the host and all hosts below it, and the
longest rule that fits decides. Other addresses are judged by a classifier.

Host names often run words together (``freebets``). They are split into the most
probable words by a unigram model (Viterbi search) whose frequencies come from
the titles of all pages. A multinomial naive Bayes model then weighs the words
of host and path. It learns from all addresses: those with one of the
``UNWANTED`` words in the host are examples of unwanted pages, and the model
finds out which other words go with them. The counts of both models are tables of
all words, joined to the names and addresses that have them.

A null address, or one without ``://``, has an empty host and path, fits no rule
and is allowed. Repeated rows get equal verdicts. If no address has an unwanted
word, all that no rule blocks are allowed.
"""

from __future__ import annotations

import math
import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.llm.texts import map_texts, stored
from souqstar.sources.tables import read_table

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Words that mark gambling, adult, advertising and malware hosts.
UNWANTED = (
    "ads adserver adult bet bets betting bingo casino escort gambling hentai jackpot lottery malware "
    "nude phishing poker porn roulette sex slots spam spyware track tracker viagra warez webcam xxx"
).split()

LONGEST_WORD = 24

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_parts = re.compile(r"[^\W\d_]+").findall


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A to Z in lower case) and path of an address."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(str.maketrans(_UPPER, _LOWER)), re.match(r"[^?#]*", rest[len(host) :])[0]


def find_rule(host: str, path: str, rules: dict[str, dict[str, str]]) -> str | None:
    """The longest rule that fits. ``rules`` maps hosts to starts of paths to rules."""
    labels, found = host.split("."), []
    for i in range(len(labels)):
        found += [rule for start, rule in rules.get(".".join(labels[i:]), {}).items() if path.startswith(start)]
    return max(found, key=len, default=None)


class Segmenter:
    """Splits a run of letters into its most probable words. ``total`` is the sum
    of all counts, needed if ``counts`` has only those of words within the run."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: math.log(total / count) for word, count in counts.items()}
        # An unknown word costs more than any known one, and more for each letter.
        self.unknown = math.log(total) + 2

    def __getitem__(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(
                min(
                    (best[start][0] + self.cost.get(name[start:end], self.unknown + 2 * (end - start)), start)
                    for start in range(max(0, end - LONGEST_WORD), end)
                )
            )
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def title_words(pages: DataFrame) -> DataFrame:
    """How often each ``word`` stands in page titles (``count``), with the unwanted
    words added as if each were among the common ones."""
    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title", 1)
    words = pages.select(F.explode(F.split(F.lower(title), r"[^\p{L}]+")).alias("word"))
    words = stored(words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count(), "title-words")
    common = words.agg(F.max("count")).first()[0] or 1
    unwanted = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, UNWANTED))), F.lit(common // 10 + 1))
    return words.union(unwanted).groupBy("word").agg(F.max("count").alias("count"))


def _parts_within(names: list[str]) -> list[list[list[str]]]:
    """All that may be a known word in each name."""
    ends = lambda name, i: range(i + 2, min(i + LONGEST_WORD, len(name)) + 1)
    return [[list({name[i:j] for i in range(len(name)) for j in ends(name, i)}) for name in names]]


def _split(total: int):
    def run(rows: list[dict]) -> list[list[list[str]]]:
        segmenter = Segmenter({known["word"]: known["count"] for row in rows for known in row["known"] or ()}, total)
        return [[segmenter[row["name"]] for row in rows]]

    return run


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """The ``words`` of each ``name``, by the counts of ``title_words``. Only those of
    words within a name are needed to split it."""
    total = counts.agg(F.sum("count")).first()[0]
    names = names.select("name", F.sha1("name").alias("key"))
    parts = map_texts(names, lambda: _parts_within, "parts array<string>", "key", "name")
    known = parts.select("key", F.explode("parts").alias("word")).join(counts, "word")
    known = known.groupBy("key").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    rows = names.join(known, "key", "left").select("name", F.struct("name", "known").alias("row"))
    return map_texts(rows, partial(_split, total), "words array<string>", "name", "row")


def _read(urls: list[str]) -> list[list]:
    """Host, names in it (its last label, the top-level domain, left out) and words
    of the path, marked apart."""
    hosts, paths = zip(*map(split_address, urls))
    names = [_parts(host.rpartition(".")[0]) for host in hosts]
    return [hosts, names, [["/" + part.lower() for part in _parts(path)] for path in paths]]


def _key(url: str) -> Column:
    """Stands for an address in joins, as addresses can be long. Null counts as empty."""
    return F.sha1(F.coalesce(url, F.lit(""))).alias("key")


def address_words(pages: DataFrame) -> DataFrame:
    """The ``key`` of each distinct address with its ``count``, the ``words`` of host
    and path, and whether an unwanted one is in the host (``bad``)."""
    urls = pages.groupBy(F.coalesce("url", F.lit("")).alias("url")).count()
    urls = urls.select(F.struct(_key("url"), "count").alias("id"), "url")
    urls = map_texts(urls, lambda: _read, "host string, names array<string>, path_words array<string>", "id", "url")
    urls = stored(urls.select("id.*", F.sha1("host").alias("host"), "names", "path_words"), "addresses")
    names = urls.groupBy("host").agg(F.first("names").alias("names")).select("host", F.explode("names").alias("name"))
    words = names.join(split_names(names.select("name").distinct(), title_words(pages)), "name")
    hosts = words.groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    none = F.array().cast("array<string>")
    found = urls.join(hosts, "host", "left").withColumn("host_words", F.coalesce("host_words", none))
    bad = F.arrays_overlap("host_words", F.array(*map(F.lit, UNWANTED)))
    return stored(found.select("key", "count", F.concat("host_words", "path_words").alias("words"), bad.alias("bad")), "address-words")


def train_classifier(addresses: DataFrame) -> tuple[float, DataFrame] | None:
    """Naive Bayes: log odds that an address is unwanted before its words are seen,
    and a table of the log odds (``weight``) that each ``word`` adds. None without
    examples of both kinds."""
    bad, good = (F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0)) for which in (F.col("bad"), ~F.col("bad")))
    urls = addresses.agg(bad.alias("bad"), good.alias("good")).first()
    if not urls.bad or not urls.good:
        return None
    words = addresses.select(F.explode("words").alias("word"), "count", "bad")
    words = stored(words.groupBy("word").agg(bad.alias("bad"), good.alias("good")), "word-counts")
    total = words.agg(F.sum(F.col("bad") + 1).alias("bad"), F.sum(F.col("good") + 1).alias("good")).first()
    weight = F.log((F.col("bad") + 1) / total.bad) - F.log((F.col("good") + 1) / total.good)
    return math.log(urls.bad / urls.good), words.select("word", weight.alias("weight"))


def _judge(rules: dict[str, str], prior: float | None):
    by_host = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, {})[slash + path] = rule

    def one(row: dict) -> tuple:
        host, path = split_address(row["url"])
        rule = find_rule(host, path, by_host)
        odds = prior + (row["added"] or 0.0) if prior is not None and host else None
        return host, path, rule, rules[rule] if rule else "block" if odds is not None and odds > 0 else "allow", odds

    return lambda rows: list(zip(*map(one, rows)))


def judge_addresses(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``host``,
    ``path``, the ``rule`` that fits (or null), the ``verdict`` (allow or block), and
    ``odds``, the classifier's log odds that the page is unwanted."""
    addresses = address_words(pages)
    model = train_classifier(addresses)
    judged = pages.select("page_id", "url", _key("url"))
    if model:
        words = addresses.select("key", F.explode("words").alias("word")).join(model[1], "word")
        # Sorted, so that equal words give equal sums.
        added = F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda total, weight: total + weight)
        judged = judged.join(words.groupBy("key").agg(added.alias("added")), "key", "left")
    else:
        judged = judged.withColumn("added", F.lit(None).cast("double"))
    judge = partial(_judge, RULES if rules is None else rules, model and model[0])
    outputs = "host string, path string, rule string, verdict string, odds double"
    return map_texts(judged.select("page_id", F.struct("url", "added").alias("row")), judge, outputs, "page_id", "row")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_addresses(read_table(spark, folder, "pages"))
