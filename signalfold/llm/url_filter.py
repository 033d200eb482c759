"""URL filters: explicit host and path rules, then a tree of path templates.

Within a host, path segments are walked from the left. A segment with few labelled
pages, or whose labelled pages are as good as its siblings', becomes a wildcard, so
similar branches merge into one template. A template is rejected
when the smoothed share of good pages among its labelled ones is too low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.common import table
from signalfold.session import discard, stored

WILDCARD = "*"
#: Up to here, paths with different numbers of segments have templates of their own.
SHAPE = 3


def host_of(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(rest, upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, else null.

    A rule such as ``("example.net/en/", "allow")`` fits its host and all its
    subdomains where the path starts with the rule's path.
    """
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        best = F.when(
            fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        ).otherwise(best)
    return best


def _segments(path: Column) -> Column:
    """The segments of a path with each run of digits written as ``#``."""
    filled = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(filled, lambda x: F.regexp_replace(x, "[0-9]+", "#"))


def _levels(paths: DataFrame, min_labelled: int) -> int:
    """How many levels have ``min_labelled`` labelled pages; no segment below can stay literal."""
    sizes = paths.filter("labelled > 0").groupBy(F.size("segments").alias("size")).agg(F.sum("labelled").alias("n"))
    labelled = 0
    for size, n in sorted(sizes.collect(), reverse=True):
        labelled += n
        if labelled >= min_labelled:
            return size
    return 0


def _without_open_end(template: Column) -> Column:
    """The template without the wildcards that end it, but for those of the first ``SHAPE`` segments."""
    literal = F.transform(template, lambda x, at: F.when(x != WILDCARD, at + 1).otherwise(0))
    return F.slice(template, 1, F.greatest(F.array_max(literal), F.lit(SHAPE)))


def path_templates(
    pages: DataFrame,
    min_labelled: int = 5,
    min_deviation: float = 2.0,
) -> DataFrame:
    """Each distinct ``(host, segments)`` with its template and the template's counts.

    ``pages`` has ``host``, ``segments`` and ``good`` (true, false, or null where
    unlabelled). A segment stays literal only when it has ``min_labelled`` labelled
    pages, however large its host is, and its share of good pages differs from its
    parent's by ``min_deviation`` standard errors or more. Paths are followed as far
    down as labels can tell branches apart.
    """
    counts = [
        F.sum("pages").alias("pages"),
        F.sum("labelled").alias("labelled"),
        F.sum("good").alias("good"),
    ]
    paths = stored(
        pages.groupBy("host", "segments").agg(
            F.count("*").alias("pages"),
            F.count("good").alias("labelled"),
            F.count_if("good").alias("good"),
        ).withColumn("template", F.array().cast("array<string>")),
        "url-paths",
    )
    for level in range(max(SHAPE, _levels(paths, min_labelled))):
        here = paths.withColumn("segment", F.get("segments", F.lit(level)))
        children = here.filter("segment is not null").groupBy("host", "template", "segment").agg(*counts)
        parents = children.groupBy("host", "template").agg(*counts).select(
            "host",
            "template",
            (F.col("good") / F.greatest("labelled", F.lit(1))).alias("rate"),
        )
        spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.greatest("labelled", F.lit(1)))
        deviates = (
            F.abs(F.col("good") / F.greatest("labelled", F.lit(1)) - F.col("rate"))
            >= min_deviation * spread
        ) & (F.col("labelled") >= min_labelled) & (spread > 0)
        literal = (
            children.join(parents, ["host", "template"])
            .filter(deviates)
            .select("host", "template", "segment", F.lit(True).alias("literal"))
        )
        part = F.when(F.col("segment").isNull(), F.array().cast("array<string>")).otherwise(
            F.array(F.when(F.col("literal"), F.col("segment")).otherwise(F.lit(WILDCARD)))
        )
        above, paths = paths, stored(
            here.join(literal, ["host", "template", "segment"], "left").select(
                "host", "segments", "pages", "labelled", "good", F.concat("template", part).alias("template")
            ),
            "url-paths",
        )
        discard(above)
    paths = paths.withColumn("template", _without_open_end(F.col("template")))
    totals = paths.groupBy("host", "template").agg(*counts)
    return paths.select("host", "segments", "template").join(totals, ["host", "template"])


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]],
    key: str = "page_id",
    url_col: str = "url",
    min_purity: float = 0.5,
    prior_pages: float = 10.0,
) -> DataFrame:
    """A verdict for every row of ``pages``: its rule's, else its template's.

    ``labelled`` has ``url`` and ``good``. A template's purity is its share of
    good labelled pages, drawn to the corpus's share as if by ``prior_pages``
    more pages, so a template without labels has the corpus's purity. Null urls
    and urls without ``://`` have an empty host and path and no rule, and are
    judged together as one template. Repeated rows get equal verdicts.
    """
    parts = lambda df, url: df.withColumns({"host": host_of(url), "path": path_of(url)})
    judged = parts(pages.select(F.col(key), F.col(url_col).alias("url")), F.col("url")).withColumn(
        "segments", _segments(F.col("path"))
    )
    known = parts(labelled.select("url", F.col("good").cast("boolean").alias("good")), F.col("url"))
    seen = judged.select("host", "segments", F.lit(None).cast("boolean").alias("good")).unionAll(
        known.select("host", _segments(F.col("path")), "good")
    )
    templates = stored(path_templates(seen), "url-templates")
    shares = known.agg(F.avg(F.col("good").cast("double"))).first()[0]
    prior = 1.0 if shares is None else shares
    purity = (F.col("good") + prior_pages * prior) / (F.col("labelled") + prior_pages)
    by_template = F.when(purity < min_purity, "block").otherwise("allow")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.join(templates, ["host", "segments"], "left").select(
        key,
        "host",
        "path",
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], by_template).alias("verdict"),
        F.concat_ws("/", F.array("host"), "template").alias("template"),
        purity.alias("purity"),
    )


#: Rules of the crawl: host and path, and what happens to pages they fit.
CRAWL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for every crawled page.

    A page's last path segment holds the number of the document made from it, so
    the documents' quality labels are labels of urls too.
    """
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    labels = table(spark, base_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    labelled = pages.withColumn("doc_id", number.try_cast("bigint")).join(
        labels, "doc_id"
    )
    return judge_urls(pages, labelled.select("url", "good"), CRAWL_RULES)
