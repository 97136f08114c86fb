"""Allow or block web pages by rules on their address, also under their other addresses.

A rule names a host and the beginning of a path and fits the host and all its subdomains.
Pages that redirect to each other or name each other as canonical are one page under
several addresses: connected components over these links spread a block to addresses that
no rule fits. An explicit rule, allow above all, always counts more than a spread block.
Everything is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.session import materialize

#: Query parameters that only track visitors.
TRACKING = "utm_[a-z]+|ref|gclid|fbclid"


def host_of(url: Column) -> Column:
    """Host in lower case: what stands between the first :// and the next /, ? or #."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _without_dots(path: Column) -> Column:
    """The path with its . and .. segments carried out."""
    steps = F.slice(F.split(path, "/"), 2, F.size(F.split(path, "/")))
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    ending = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    resolved = F.concat(F.lit("/"), F.array_join(kept, "/"), ending)
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.regexp_replace(resolved, "^//$", "/")).otherwise(path)


def address_of(url: Column) -> Column:
    """What identifies a page: host, path and query without fragment and tracking; the scheme does not count."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?<=[?&])(?:{TRACKING})=[^&]*&?", ""), r"[?&]$", "")
    return F.concat(host_of(url), F.regexp_replace(_without_dots(path_of(url)), "^$|(?<=.)/$", ""), query)


def page_links(pages: DataFrame) -> DataFrame:
    """Links (src, dst) from pages (url, html) to their canonical address or redirect target.

    Reads ``<link rel="canonical" href>`` and ``<meta http-equiv="refresh">``. Relative
    targets start from the page's own url. Targets of other kinds, such as ``mailto:``,
    are no address and are left out.
    """
    tags = F.regexp_extract_all("html", F.lit(
        r"""(?i)<(?:link\b[^>]*\brel\s*=\s*["']?canonical|meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh|link\b(?=[^>]*\bhref)(?=[^>]*\bcanonical))[^>]*>"""), F.lit(0))
    target = F.regexp_extract("tag", r"""(?i)\b(?:href\s*=\s*["']?|url\s*=\s*["']?)([^"'\s>]+)""", 1)
    scheme = F.regexp_extract("url", "^([^:/?#]+):", 1)
    site, path = F.concat(scheme, F.lit("://"), host_of(F.col("url"))), path_of(F.col("url"))
    absolute = (F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
                .when(F.col("target").startswith("//"), F.concat(scheme, F.lit(":"), "target"))
                .when(F.col("target").startswith("/"), F.concat(site, "target"))
                .when((F.col("target") == "") | F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
                .when(F.col("target").startswith("#"), F.col("url"))
                .when(F.col("target").startswith("?"), F.concat(site, path, "target"))
                .otherwise(F.concat(site, F.regexp_replace(path, "[^/]*$", ""), F.when(path == "", "/").otherwise(""), "target")))
    return (pages.select("url", F.explode(tags).alias("tag")).select("url", target.alias("target"))
            .select(address_of(F.col("url")).alias("src"), address_of(absolute).alias("dst"))
            .where("src <> '' and dst <> ''"))


def _host_and_parents(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``pages`` (page_id, url, html).

    ``rules`` has host, path and verdict (allow or block). Of the rules that fit a url the
    longest counts, and of equally long ones an allow. Where none fits, the verdict is
    block if the page is blocked by a rule under another address, else allow: an address
    is the url without scheme, fragment and tracking, and ``links`` (src, dst), by default
    those in the pages' own HTML, join addresses. A null url or one without :// has an empty
    host and path, fits no rule and is allowed. Repeated rows are judged one by one; other
    columns are ignored, and an empty table gives an empty result.
    """
    url = F.col("url")
    urls = materialize(pages.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
                       .select("url", host_of(url).alias("host"), path_of(url).alias("path"),
                               address_of(url).alias("address")), "urls")
    named = rules.select(F.col("host").alias("parent"), F.col("path").alias("begins"), "verdict").distinct()
    fitting = (urls.select("url", "path", F.explode(_host_and_parents(F.col("host"))).alias("parent"))
               .join(named, "parent").where(F.col("path").startswith(F.col("begins")))
               .groupBy("url").agg(F.max(F.struct(
                   F.length(F.concat("parent", "begins")).alias("size"), (F.col("verdict") == "allow").alias("allows"),
                   F.concat("parent", "begins").alias("rule"), "verdict")).alias("own")))
    judged = materialize(urls.join(fitting.select("url", "own.rule", "own.verdict"), "url", "left"), "urls")

    aliases = connected_components(page_links(pages) if links is None else links)
    placed = judged.where("address <> ''").join(aliases, F.col("address") == F.col("node"), "left")
    placed = placed.withColumn("page", F.coalesce("component", "address"))
    blocked = placed.where("verdict = 'block'").select("page").distinct().withColumn("spread", F.lit("block"))
    spread = placed.where("verdict is null").join(blocked, "page").select("url", "spread")
    verdicts = (judged.join(spread, "url", "left")
                .select(F.col("url").alias("judged"), "host", "path", "rule",
                        F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict")))
    return (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
            .join(verdicts, F.col("url") == F.col("judged")).select("page_id", "host", "path", "rule", "verdict"))
