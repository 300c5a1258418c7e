"""URL filtering with glob allow/block rules, all matched in a single pass over each URL.

Spark parses the URLs, and one automaton per task matches them, with no shuffle. Every 64 characters
of rules cost 64 bytes of automaton memory and one machine-word operation per URL byte.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import with_struct_fields
from ledgerloom.llm.expressions import ascii_lower
from ledgerloom.llm.kernels.shift_and import FIELD_END, compile_globs, first_match

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Maximum machine words of automaton state updated at once, across all URLs in a batch.
_MAX_STATE_WORDS = 2**17


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict!r}")


@dataclass(frozen=True)
class UrlRule:
    r"""An allow or block rule for paths starting with `path` on `host` and its subdomains.

    Both are globs: `*` matches any sequence of characters, `?` matches one character, `[a-z]` and
    `[!a-z]` match one character in or not in an ASCII set, and `\` escapes the next character.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        _validate_verdict(self.verdict)

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, excluding the query string and fragment."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, and its `verdict`.

    The longest matching rule takes precedence; ties are broken in favour of block rules, then
    alphabetically. If no rule matches, `rule` is null and the verdict is `default`. A URL that is
    null, empty or missing `://` has an empty host and path. Long URLs are not truncated, and rows
    are evaluated independently. Existing columns with any of the four output names are overwritten,
    and empty input produces an empty result.
    """
    _validate_verdict(default)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    automaton = compile_globs(
        [
            (f"*.{rule.host.translate(_ASCII_LOWERCASE_TABLE)}", f"{rule.path}*")
            for rule in sorted_rules
        ]
    )
    verdict_lookup = pa.array(
        [(None, default), *((rule.name, rule.verdict) for rule in sorted_rules)],
        pa.struct([("rule", pa.string()), ("verdict", pa.string())]),
    )
    batch_size = max(_MAX_STATE_WORDS // len(automaton.initial), 1)

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        rule_indices = np.empty(len(urls), np.int64)
        for start in range(0, len(urls), batch_size):
            rule_indices[start : start + batch_size] = first_match(
                automaton, urls[start : start + batch_size].to_pylist()
            )
        return verdict_lookup.take(rule_indices + 1)

    host, path = extract_host_and_path(F.col("url"))
    # Prepend a dot so that the same glob matches both a host and its subdomains.
    encoded_url = F.concat(
        F.lit(b"."),
        F.col("host").cast("binary"),
        F.lit(FIELD_END),
        F.col("path").cast("binary"),
    )
    return with_struct_fields(
        pages.withColumns({"host": host, "path": path}), match_rules(encoded_url)
    )
