"""URL allowlist and blocklist filtering backed by a memory-mapped digest index. Pages are never shuffled."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import ascii_lower, named, with_text_fields
from shelfcast.llm.digest_index import MAX_INDEX_BYTES, PART_BYTES, DigestIndex
from shelfcast.llm.texts import Texts
from shelfcast.operators.keyed import SizedLookup

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Key suffix for the entry storing a host's rule path lengths. Hosts never contain it, so these keys cannot collide.
LENGTHS_MARK = "?"


@dataclass(frozen=True)
class UrlRules:
    """Indexed URL rules and the maximum number of domain labels in any rule's host."""

    index: DigestIndex
    most_labels: int

    def best(self, hosts: list[str], paths: list[str]) -> dict[int, tuple[str, str]]:
        """Return the longest matching rule and its verdict, keyed by URL position. Unmatched URLs are omitted.

        The first lookup finds the rule path lengths for each host and its parent domains. The second looks up
        the URL's path prefixes of those lengths.
        """
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        path_lengths = self.index.find(
            [domain + LENGTHS_MARK for _, domain in domains], "path_lengths"
        )
        candidates = [
            (*domains[position], length)
            for position, lengths in path_lengths.items()
            for length in lengths
        ]
        candidates = [
            (row, domain, length)
            for row, domain, length in candidates
            if length <= len(paths[row])
        ]
        candidates.sort(
            key=lambda candidate: (len(candidate[1]) + candidate[2], len(candidate[1]))
        )
        keys = [domain + paths[row][:length] for row, domain, length in candidates]
        verdicts = self.index.find(keys, "verdict")
        return {
            candidates[position][0]: (keys[position], verdicts[position])
            for position in sorted(verdicts)
        }

    def _domains(self, host: str) -> Iterator[str]:
        labels = host.rsplit(".", self.most_labels)
        return (
            ".".join(labels[-count:])
            for count in range(1, min(len(labels), self.most_labels) + 1)
        )


def index_rules(
    rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES, part_bytes: int = PART_BYTES
) -> UrlRules:
    """Build an index from a DataFrame of ``RULE_SCHEMA`` rows. See ``DigestIndex.build`` for details.

    Hosts are ASCII-lowercased. A null or empty path matches every path, and any other gets a leading slash if it
    lacks one. Rules with an invalid host, or with a verdict other than allow or block, are ignored. If a rule appears
    with both verdicts, block takes precedence.
    """
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").rlike(r"\A[^/?#]+\z")
    )
    valid_rules = valid_rules.select(
        "verdict", ascii_lower(F.col("host")).alias("host"), path.alias("path")
    )
    verdicts = valid_rules.groupBy(F.concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("verdict")
    )
    rules_by_host = valid_rules.groupBy(
        F.concat("host", F.lit(LENGTHS_MARK)).alias("key")
    )
    path_lengths = rules_by_host.agg(
        F.collect_set(F.length("path")).alias("path_lengths")
    )
    entries = SizedLookup(
        verdicts.unionByName(path_lengths, allowMissingColumns=True),
        most_labels="max(if(verdict IS NULL, regexp_count(key, '[.]') + 1, 0))",
    )
    return UrlRules(
        DigestIndex.build(entries, max_bytes, part_bytes),
        entries.metrics["most_labels"] or 0,
    )


def judge_urls(
    pages: DataFrame, rules: UrlRules, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, is ASCII-lowercased and includes any port; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence, with ties broken by the
    longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    All rows are preserved, including very long or duplicate URLs. Existing columns with the output names are
    replaced, and empty input gives empty output.
    """

    def match_rules(hosts: Texts, paths: pa.Array) -> dict[str, tuple]:
        matches = rules.best(hosts.strings.to_pylist(), paths.to_pylist())
        rule, verdict = zip(
            *(matches.get(row, (None, default)) for row in range(len(hosts))),
            strict=True
        )
        return {"rule": rule, "verdict": verdict}

    sanitized_url = F.make_valid_utf8(F.coalesce(named(url), F.lit("")))
    host, path = (
        F.regexp_extract(sanitized_url, HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    return with_text_fields(
        parsed,
        match_rules,
        {"rule": "string", "verdict": "string"},
        F.col("host"),
        F.col("path"),
    )
