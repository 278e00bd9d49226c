"""URL filtering by host and path rules and a domain blocklist, without joining pages to either.

Each URL is expanded into the lookup keys that could match a rule or blocklist entry. A Bloom filter
cascade, built over the keys of the whole corpus, then provides an exact membership test.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from lossbook.llm.cascade import build_cascade
from lossbook.llm.columns import let, null_to_empty, with_struct_fields

# Domain name keywords that indicate adult, advertising, gambling, pharmacy or spam sites.
UNWANTED_DOMAIN_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _lower_case(
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 2)


def build_keyword_blocklist(
    pages: DataFrame,
    keywords: Sequence[str] = UNWANTED_DOMAIN_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Build a fallback blocklist of each ``host`` with one of ``keywords`` as a whole word."""
    hosts = pages.select(extract_host(url_col).alias("host"))
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return hosts.filter(has_keyword).distinct()


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``blocklisted`` and ``verdict`` columns.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); ``blocklist`` has
    ``host``. An entry matches its host and all subdomains; a rule also requires a path prefix
    match. The longest matching rule wins, with ties going to the longer host, then to ``block``.
    If no rule matches, a URL is blocked if it is blocklisted.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Entries with a
    null are ignored, duplicates have no effect, and any input may be empty. Every page is returned,
    and existing columns with the same names as the added ones are overwritten.
    """
    rules = rules.select(_lower_case("host").alias("host"), "path", "verdict").dropna()
    blocklist = blocklist.select(_lower_case("host").alias("host")).dropna()
    entries = rules.unionByName(blocklist, allowMissingColumns=True)
    path_lengths, max_labels = entries.agg(
        collect_set(F.length("path")), F.max(_label_count(col("host")))
    ).first()

    def host_suffixes(host: Column) -> Column:
        counts = sequence(lit(1), least(_label_count(host), lit(max_labels or 1)))
        return array_remove(
            transform(counts, lambda count: _last_labels(host, count)), ""
        )

    host, path = col("host"), col("path")
    parsed_pages = with_struct_fields(
        pages,
        struct(
            extract_host(url_col).alias("host"), extract_path(url_col).alias("path")
        ),
    )
    candidate_rules = _candidate_rules(host_suffixes(host), path, sorted(path_lengths))
    keys = concat(host_suffixes(host), transform(candidate_rules, _rule_key))
    cascade = build_cascade(
        listed=rules.select(_rule_key(struct("*")).alias("key")).union(blocklist),
        universe=parsed_pages.select(explode(keys).alias("key")),
    )

    def resolve_verdict(rule: Column) -> Column:
        blocklisted = exists(
            host_suffixes(host), lambda domain: cascade.contains(domain)
        )
        blocklist_verdict = when(blocklisted, "block").otherwise("allow")
        return struct(
            concat(rule["host"], rule["path"]).alias("rule"),
            coalesce(rule["verdict"], blocklist_verdict).alias("verdict"),
            blocklisted.alias("blocklisted"),
        )

    matching_rules = F.filter(
        candidate_rules, lambda rule: cascade.contains(_rule_key(rule))
    )
    return with_struct_fields(
        parsed_pages, let(array_max(matching_rules), resolve_verdict)
    )


def _candidate_rules(
    domains: Column, path: Column, path_lengths: Sequence[int]
) -> Column:
    """Generate every rule that could match the URL, as structs that sort by precedence."""
    lengths = F.filter(
        lit(list(path_lengths)).cast("array<int>"), lambda n: n <= F.length(path)
    )

    def rules_for_prefix(domain: Column, length: Column) -> Column:
        fields = (
            (F.length(domain) + length).alias("length"),
            F.length(domain).alias("host_length"),
            domain.alias("host"),
            left(path, length).alias("path"),
        )
        return array(
            *(struct(*fields, lit(v).alias("verdict")) for v in ("allow", "block"))
        )

    def rules_for_domain(domain: Column) -> Column:
        return flatten(
            transform(lengths, lambda length: rules_for_prefix(domain, length))
        )

    return flatten(transform(domains, rules_for_domain))


def _rule_key(rule: Column) -> Column:
    """Build a lookup key, unique across rules and domains as no host or path contains ``#``."""
    return concat_ws("#", rule["verdict"], rule["host"], rule["path"])


def _lower_case(host: Column | str) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)


def _label_count(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
