"""Allow or block URLs by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchback.llm import texts

SLOTS = 1 << 18
_SIZES = (3, 4, 5)

#: A small labelled table of invented URLs: gambling, drugs, loans, fakes and link farms against everyday sites.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")


def labelled_urls(path: str | Path = LABELLED_URLS) -> list[tuple[str, int]]:
    """The rows of a labelled table with the columns ``url`` and ``blocked`` (0 or 1)."""
    with open(path, newline="", encoding="utf-8") as rows:
        return [(row["url"], int(row["blocked"])) for row in csv.DictReader(rows)]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(hosts: Sequence[str], paths: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of many URLs at once: the URL's number and the slot of each."""
    found = [np.zeros(0, np.int64)]
    for part, column in enumerate((hosts, paths)):
        raw = [f"^{text}$".encode() for text in column]
        data, row = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64), np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        for size in _SIZES:
            count = max(0, len(data) - size + 1)
            code = np.full(count, 2 * size + part, np.uint64)
            for k in range(size):
                code = (code << np.uint64(8)) | data[k:k + count]
            whole = row[:count] == row[size - 1:]
            found.append(np.unique(row[:count][whole] * SLOTS + (texts.mix(code[whole]) % np.uint64(SLOTS)).astype(np.int64)))
    both = np.unique(np.concatenate(found))
    return both // SLOTS, both % SLOTS


@dataclass(frozen=True)
class UrlModel:
    """Weights by n-gram slot; the intercept comes last."""

    weights: np.ndarray

    def scores(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        url, slot = _grams(hosts, paths)
        total = np.bincount(url, self.weights[slot], minlength=len(hosts))
        size = np.maximum(1, np.bincount(url, minlength=len(hosts)))
        return 1 / (1 + np.exp(-(total / np.sqrt(size) + self.weights[-1])))


def _parts(url: str) -> tuple[str, str]:
    rest = url.partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def train(labelled: Sequence[tuple[str, int]], blocked_share: float = 0.2, steps: int = 3000, rate: float = 4.0, shrink: float = 1e-4) -> UrlModel:
    """Fit the model on (url, label) rows by gradient descent; without rows every URL scores 0.5.

    A labelled table holds far more unwanted URLs than the web does.  The intercept
    is moved to ``blocked_share``, the share expected among the URLs to judge, so
    that a host about which nothing is known passes.
    """
    parts, labels = [_parts(url) for url, _ in labelled], np.array([label for _, label in labelled], float)
    url, slot = _grams([host for host, _ in parts], [path for _, path in parts])
    used = np.append(np.unique(slot), SLOTS)  # the last slot is the intercept
    inputs, fitted, weights = np.zeros((len(parts), len(used))), np.zeros(len(used)), np.zeros(SLOTS + 1)
    inputs[url, np.searchsorted(used, slot)] = np.bincount(url)[url] ** -0.5 if len(url) else 0
    inputs[:, -1] = 1
    for _ in range(steps if len(labelled) else 0):
        error = 1 / (1 + np.exp(-inputs @ fitted)) - labels
        fitted -= rate * (inputs.T @ error / len(labels) + shrink * fitted)
    weights[used] = fitted
    if 0 < labels.sum() < len(labels):
        weights[SLOTS] += np.log(blocked_share / (1 - blocked_share)) - np.log(labels.mean() / (1 - labels.mean()))
    return UrlModel(weights)


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel) -> DataFrame:
    """A verdict for every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` are (verdict, ``host/path``) pairs.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest rule wins,
    the first of equally long ones.  Without a rule the model decides: it blocks
    from a score of 0.5 on.  The score is the model's for every URL.  A null URL or
    one without ``://`` has an empty host and path.
    """
    held = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series(held.value.scores(hosts, paths))

    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1]), reverse=True)[::-1]:
        name, slash, path = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = split.withColumn("score", score("host", "path"))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "score")
