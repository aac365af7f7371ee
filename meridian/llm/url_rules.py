"""Allow and block rules for URLs, looked up in a trie.

The trie's branches are host labels from the last to the first (``org``,
``example``), so that a rule for a host also fits its subdomains. Each host
node holds a second trie of path segments; a rule may end inside a segment.
Where several rules fit, the longest decides, and of two equally long ones the
blocking one. Looking up a URL takes time for its own labels and segments, not for
the number of rules. The trie is built once from the caller's rules and broadcast;
only the URL column is read, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path). The host follows the first ``://`` and has A-Z in lower
    case; NULL and URLs without ``://`` give two empty strings."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


class RuleTrie:
    """Rules are (verdict, host, path prefix); the path starts with ``/``."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"unknown verdict {verdict!r}")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *folders, last = path.split("/")
            node = node.setdefault(None, {})  # no label is None: the paths of this host
            for folder in folders:
                node = node.setdefault(folder, {})
            # Rules that end in this folder, by length and then by their last characters.
            ends = node.setdefault(None, {}).setdefault(len(last), {})
            if last not in ends or verdict == BLOCK:
                ends[last] = (verdict, host.lower() + path)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """(verdict, rule) of the longest rule that fits, or None."""
        found: list[tuple[str, str]] = []
        node = self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                self._fitting(node[None], path, found)
        return max(found, key=lambda x: (len(x[1]), x[0] == BLOCK), default=None)

    @staticmethod
    def _fitting(node: dict, path: str, found: list[tuple[str, str]]) -> None:
        segments = path.split("/")
        for k, segment in enumerate(segments):
            for length, ends in node.get(None, {}).items():
                if length <= len(segment) and (rule := ends.get(segment[:length])):
                    found.append(rule)
            node = node.get(segment)
            if node is None:
                return


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = ALLOW,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A row per page: id, host, path, rule, verdict. ``rule`` is the deciding
    rule's host and path, NULL where none fits; then ``otherwise`` is the verdict."""
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [trie.value.find(*x) or (otherwise, None) for x in parts]
            columns = [[x[0] for x in parts], [x[1] for x in parts],
                       [x[1] for x in found], [x[0] for x in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                ["id", "host", "path", "rule", "verdict"])

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(judged, f"id {kind}, host string, path string, rule string, "
                                     "verdict string").withColumnRenamed("id", id_col)
