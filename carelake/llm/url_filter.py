"""URL filtering by allow and block rules.

Rules are stored as one file: 64-bit xxhash keys in sorted order, and behind
them the full rules. The file goes to every worker once and is mapped into
memory, so all tasks of a machine share its pages. A batch of URLs is looked
up by one vectorised binary search, and each hit is confirmed against the
stored rule, since two rules may share a key.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carelake.llm.shared import ascii_lower
from carelake.sources.files import write_bytes
from carelake.sources.store import shared_work_dir

_MAX_FILE_BYTES = 1 << 30


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _stored(host: str, path: str) -> bytes:
    return f"{host}\n{path}".encode()


def digest_file(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The content of a rule file: sizes, path lengths, keys, ends and texts."""
    unique = {_stored(host, path): verdict for host, path, verdict in rules}
    hashed = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in unique)
    lengths = sorted({len(rule.decode().split("\n", 1)[1]) for rule in unique})
    texts = [rule + b"\n" + unique[rule].encode() for _, rule in hashed]
    return b"".join([
        np.array([len(hashed), len(lengths)], "<i8").tobytes(),
        np.array(lengths, "<i8").tobytes(),
        np.array([h for h, _ in hashed], "<u8").tobytes(),
        np.cumsum([0, *map(len, texts)]).astype("<i8").tobytes(),
        *texts,
    ])


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        n, k = np.fromfile(path, "<i8", 2).tolist()
        data = np.memmap(path, np.uint8, "r")
        self.lengths = data[16 : 16 + 8 * k].view("<i8").tolist()
        self.keys = data[16 + 8 * k :][: 8 * n].view("<u8")
        self.ends = data[16 + 8 * (k + n) :][: 8 * (n + 1)].view("<i8")
        self.texts = data[16 + 8 * (k + 2 * n + 1) :]

    def candidates(self, host: str, path: str) -> list[tuple[str, str]]:
        """Every rule that could fit a URL, the longest first."""
        hosts, rest = [host], host
        while "." in rest:
            rest = rest.split(".", 1)[1]
            hosts.append(rest)
        fits = [(h, path[:size]) for h in hosts for size in self.lengths if size <= len(path)]
        return sorted(fits, key=lambda rule: (-len(rule[0]) - len(rule[1]), -len(rule[0])))

    def match(self, urls: list[tuple[str, str]]) -> dict[tuple[str, str], tuple[str, str]]:
        """The rule and verdict of each distinct (host, path) that some rule fits."""
        owners, asked = [], []
        for url in dict.fromkeys(urls):
            for rule in self.candidates(*url):
                owners.append(url)
                asked.append(_stored(*rule))
        found: dict[tuple[str, str], tuple[str, str]] = {}
        if not asked or not len(self.keys):
            return found
        keys = np.fromiter(map(xxhash.xxh64_intdigest, asked), np.uint64, len(asked))
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        for i in np.flatnonzero(last > first).tolist():
            for at in range(first[i], last[i]):
                text = self.texts[self.ends[at] : self.ends[at + 1]].tobytes()
                rule, verdict = text.rsplit(b"\n", 1)
                if rule == asked[i]:
                    found.setdefault(owners[i], (rule.decode().replace("\n", ""), verdict.decode()))
        return found


def url_verdict(
    spark: SparkSession, host: Column, path: Column, rules: Iterable[tuple[str, str, str]], default: str = "allow"
) -> Column:
    """A struct of the ``rule`` that decides on a URL and its ``verdict``.

    A rule (host, path, verdict) fits its host and all subdomains when the
    URL's path starts with the rule's. The longest fitting rule decides, of
    equally long ones the one with the longer host; of a repeated rule the
    last verdict counts. Without a fitting rule, ``rule`` is NULL and the
    verdict is ``default``. NULL hosts and paths read as empty. Rules that
    take over 1 GB are refused.
    """
    content = digest_file(rules)
    if len(content) > _MAX_FILE_BYTES:
        raise ValueError("the rules are too large to hold on every worker")
    name = f"url-rules-{uuid.uuid4().hex}"
    target = posixpath.join(shared_work_dir(spark), name)
    write_bytes(spark, target, content)
    spark.sparkContext.addFile(target)

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = [(h or "", p or "") for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        found = RuleFile(SparkFiles.get(name)).match(urls)
        fits = [found.get(url, (None, default)) for url in urls]
        return pa.StructArray.from_arrays(
            [pa.array([rule for rule, _ in fits], pa.string()), pa.array([v for _, v in fits], pa.string())],
            names=["rule", "verdict"],
        )

    return judge(host, path)
