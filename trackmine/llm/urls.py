"""Judge URLs by site rules, and by the reputation of their host where no rule fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize

#: (verdict, host, path): the rule covers the host, its subdomains, and paths that start so.
RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]
#: Common public suffixes of two labels; any other suffix is a host's last label.
TWO_LABEL_SUFFIXES = [
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr",
    "co.in", "com.cn", "com.tw", "com.hk", "com.sg", "com.br", "com.ar", "com.mx", "com.tr", "co.za", "co.il",
]
#: Bounds of a prior's weight, in pages.
LIGHTEST, HEAVIEST = 1.0, 10_000.0
A_Z, a_z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), A_Z, a_z)


def url_path(url) -> F.Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host) -> F.Column:
    """The part of a host under which anyone can register a name."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host) -> F.Column:
    """The suffix and one label before it: the part of a host that has one owner."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def prior_weight(groups: DataFrame, parent: str | None) -> float:
    """Pages that the parent's bad share is worth as a prior, estimated from how much groups differ.

    ``groups`` has ``k`` bad of ``n`` pages each. The variance of outcomes inside groups, over the
    variance between the groups of one parent beyond chance, is the sum of a beta prior's two
    parameters. Groups that differ no more than by chance make the prior heaviest.
    """
    sums = groups.groupBy(*([parent] if parent else [])).agg(
        F.sum("k").alias("k"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("k") * F.col("k") / F.col("n")).alias("kk"), F.sum(F.col("n") * F.col("n")).alias("nn"))
    row = sums.where("n > 0").agg(
        F.sum(F.col("kk") - F.col("k") * F.col("k") / F.col("n")).alias("between"), F.sum(F.col("k") - F.col("kk")).alias("within"),
        F.sum(F.col("groups") - 1).alias("others"), F.sum(F.col("n") - F.col("groups")).alias("repeats"),
        F.sum(F.col("n") - F.col("nn") / F.col("n")).alias("size")).first()
    if not row.others or not row.repeats:
        return HEAVIEST
    chance = row.within / row.repeats
    excess = (row.between - row.others * chance) / row.size
    return min(max(chance / excess, LIGHTEST), HEAVIEST) if excess > 0 else HEAVIEST


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Lower-bounded share of bad pages per host, domain and suffix: (level, name, rate, bound).

    ``outcomes`` has (host, bad). Each level's bad share is a beta-binomial posterior whose prior
    is what the other pages of the level above tell: all pages, then suffix, registered domain and
    host. The prior's weight is estimated for each level, see :func:`prior_weight`, and is never
    more than those pages are worth. ``bound`` is the lower
    posterior bound at ``z`` standard deviations, so that few pages never condemn a host. Rows
    with a null host or outcome are left out; a host without outcomes has no row and inherits
    its domain's.
    """
    seen = outcomes.where("host is not null and bad is not null")
    hosts = seen.groupBy("host").agg(F.sum(F.col("bad").cast("double")).alias("k"), F.count(F.lit(1)).cast("double").alias("n"))
    hosts = materialize(hosts.withColumns({"domain": registered_domain("host"), "suffix": public_suffix("host")}), "hosts")
    sums = [F.sum("k").alias("k"), F.sum("n").alias("n")]
    domains = materialize(hosts.groupBy("domain", "suffix").agg(*sums), "domains")
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("k", "n")]).first()

    def posterior(level: str, rows: DataFrame, weight: float) -> DataFrame:
        """``rows`` has the parent's posterior as ``bad`` and ``good`` pages, from which a group's own are taken."""
        bad, good = F.col("bad") - F.col("k"), F.col("good") - (F.col("n") - F.col("k"))
        share = F.least(F.lit(weight), bad + good) / (bad + good)
        out = rows.select(F.col(level).alias("name"), (F.col("k") + share * bad).alias("bad"), (F.col("n") - F.col("k") + share * good).alias("good"))
        rate = F.col("bad") / (F.col("bad") + F.col("good"))
        spread = F.sqrt(rate * (1 - rate) / (F.col("bad") + F.col("good") + 1))
        return materialize(out.select(F.lit(level).alias("level"), "*", rate.alias("rate"), F.greatest(rate - z * spread, F.lit(0.0)).alias("bound")), "reputation")

    def under(rows: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
        return rows.join(parents.select(F.col("name").alias(parent), "bad", "good"), parent)

    s = posterior("suffix", suffixes.withColumns({"bad": F.lit(total.k + 1), "good": F.lit(total.n - total.k + 1)}), prior_weight(suffixes, None))
    d = posterior("domain", under(domains, s, "suffix"), prior_weight(domains, "suffix"))
    h = posterior("host", under(hosts, d, "domain"), prior_weight(hosts, "domain"))
    return h.unionByName(d).unionByName(s).select("level", "name", "rate", "bound")


def filter_urls(pages: DataFrame, reputation: DataFrame, rules=RULES, block_above: float = 0.5) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``bound`` and ``verdict`` to every page.

    The longest rule that fits decides. Else a page is blocked when the bad share of its host,
    or of the nearest level above that has outcomes, is surely above ``block_above``. A null url
    or one without ``://`` has an empty host and path, fits no rule and is allowed, as is a
    page of a suffix never seen. Columns of these names are replaced; rows never multiply.
    """
    host, path = F.col("host"), F.col("path")
    pages = pages.drop("host", "path", "rule", "bound", "verdict").withColumns({"host": url_host("url"), "path": url_path("url")})
    ranked = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ranked]
    rule = F.coalesce(*[F.when(f, F.lit(h + p)) for f, (_, h, p) in zip(fits, ranked)], F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(f, F.lit(v)) for f, (v, _, _) in zip(fits, ranked)], F.lit(None).cast("string"))
    # hosts are judged once each, then joined to their pages
    hosts = pages.select("host").distinct()
    for level, name in (("host", host), ("domain", registered_domain("host")), ("suffix", public_suffix("host"))):
        own = reputation.where(F.col("level") == level).select(F.col("name").alias(f"_{level}"), F.col("bound").alias(f"_{level}_bound"))
        hosts = hosts.join(own, name == F.col(f"_{level}"), "left")
    # stored, so that the join below can split a host with very many pages
    hosts = materialize(hosts.select("host", F.coalesce("_host_bound", "_domain_bound", "_suffix_bound").alias("bound")), "judged-hosts")
    out = pages.join(hosts, "host", "left")
    judged = F.when(F.col("bound") > block_above, "block").otherwise("allow")
    return out.withColumns({"rule": rule, "verdict": F.coalesce(ruled, judged)})


def judged_pages(spark, folder: str) -> DataFrame:
    """Verdict on every crawled page.

    The last number in a page's path names the document taken from it; where that document has
    a quality label, the label is the page's outcome.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("bad")).distinct()
    number = F.regexp_extract(url_path("url"), r"([0-9]{1,18})[^0-9]*$", 1)
    taken = pages.withColumns({"host": url_host("url"), "doc_id": number.try_cast("bigint")})
    reputation = host_reputation(taken.join(labels, "doc_id").select("host", "bad"))
    return filter_urls(pages, reputation).select("page_id", "host", "path", "rule", "verdict", "bound")
