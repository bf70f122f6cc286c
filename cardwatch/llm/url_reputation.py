"""URL filter: listed rules first, an empirical-Bayes reputation of the host for the rest.

Pages on which a rule speaks are labelled outcomes. A host's share of blocked pages is shrunk
towards that of its registered domain, the domain's towards its suffix, and the suffix's
towards all pages. Each step is a beta-binomial prior whose strength follows from how much
the rates differ at that level. A page without a rule is blocked if, with a margin for
doubt, its host's rate is still above one half.

Only built-in functions are used, and only counts per host are joined back to the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_ABOVE = 0.5
MARGIN = 1.64
#: Suffixes of two labels under which unrelated sites are registered; any other suffix is the last label.
LONG_SUFFIXES = """
    ac.uk co.uk gov.uk ltd.uk me.uk net.uk nhs.uk org.uk plc.uk sch.uk com.au edu.au gov.au id.au net.au org.au
    ac.nz co.nz govt.nz net.nz org.nz ac.jp co.jp go.jp ne.jp or.jp ac.kr co.kr go.kr or.kr ac.in co.in gov.in net.in org.in
    com.br gov.br net.br org.br com.ar com.co com.mx com.pe com.tr org.tr com.ua com.pl com.cn edu.cn gov.cn net.cn org.cn
    com.hk com.sg com.tw com.my com.ph com.vn ac.id co.id or.id ac.th co.th ac.il co.il org.il ac.za co.za org.za co.ke com.ng com.eg
""".split()


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits columns ``host`` and ``path``, and its verdict. A rule is a host,
    which stands for its subdomains too, and the beginning of a path."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame) -> float:
    """Prior strength of a level from columns n, bad and prior: the fewer differences between
    groups beyond chance, the stronger the pull to the prior."""
    rate = F.col("bad") / F.col("n")
    spread, chance = groups.where("n > 1").agg(
        F.sum(F.col("n") * (rate - F.col("prior")) ** 2) / F.sum("n"),
        F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))) / F.sum("n")).first()
    if not spread or not chance:
        return 10.0
    return min(max(chance / spread - 1, 1.0), 1000.0)


def _shrunk(groups: DataFrame, key: str) -> DataFrame:
    """The groups' posterior rates. A prior weighs no more than what it rests on itself."""
    strength = F.least(F.lit(_strength(groups)), F.col("prior_weight"))
    total = F.col("n") + strength
    return groups.select(key, ((F.col("bad") + strength * F.col("prior")) / total).alias("rate"), total.alias("weight"))


def host_reputation(hosts: DataFrame) -> DataFrame:
    """From host, n and bad (labelled and blocked pages) to host, rate and weight of its posterior."""
    parts = F.split("host", r"\.")

    def ending(labels: int) -> Column:
        return F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - labels, F.lit(0)) + 1, labels))

    long = ending(2).isin(LONG_SUFFIXES)
    hosts = hosts.withColumns({"suffix": F.when(long, ending(2)).otherwise(ending(1)),
                               "domain": F.when(long, ending(3)).otherwise(ending(2))})
    totals = hosts.agg(F.sum("bad"), F.sum("n")).first()
    overall = (totals[0] or 0) / totals[1] if totals[1] else 0.0

    def level(key: str, *more: str) -> DataFrame:
        return hosts.groupBy(key, *more).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    suffixes = _shrunk(level("suffix").withColumns(
        {"prior": F.lit(overall), "prior_weight": F.lit(float(totals[1] or 0) + 1)}), "suffix")
    domains = _shrunk(level("domain", "suffix").join(
        suffixes.select("suffix", F.col("rate").alias("prior"), F.col("weight").alias("prior_weight")), "suffix"), "domain")
    domains = domains.select("domain", F.col("rate").alias("prior"), F.col("weight").alias("prior_weight"))
    return _shrunk(hosts.join(domains, "domain"), "host")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, and the host's rate and its lower bound.

    A missing url, or one without ``://``, has an empty host and path and no rule; pages without
    a host share one reputation. Without any labelled page everything is allowed.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = matching_rule(rules)
    judged = split.withColumns({"rule": rule, "listed": verdict})
    counts = judged.groupBy("host").agg(
        F.count("listed").alias("n"), F.count(F.when(F.col("listed") == "block", 1)).alias("bad"))
    bound = F.col("rate") - MARGIN * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    known = host_reputation(counts).select("host", "rate", bound.alias("lower_bound"))
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", F.when(F.col("lower_bound") > BLOCK_ABOVE, "block").otherwise("allow")).alias("verdict"),
        "rate", "lower_bound")
