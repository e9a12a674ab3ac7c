"""URL verdicts from listed rules and from learned path templates.

Listed rules come first.  For all other URLs, the paths of each host form a
tree of segments.  A segment value that few URLs share is a variable part
(an id, a slug) and becomes ``*``.  The tree goes on as deep as a branch has
enough URLs.  From the leaves up to the host, sibling branches whose labelled pages
do not differ significantly are merged; one that differs keeps a verdict of its own.
A template is rejected when the smoothed share of good pages among its labelled
pages is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.session import cut

#: (verdict, host and path): fits the host and its subdomains where the path starts so.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
#: A segment value is a branch of its own with this many URLs and this share of its siblings'.
#: A branch with fewer URLs is not split further.
MIN_BRANCH_URLS, MIN_BRANCH_SHARE = 20, 0.02
#: Branches further from their siblings than this many standard errors stay apart.
DIFFERENT = 2.58
#: Weight of the overall share of good pages, in labelled pages, and the least share to allow.
PRIOR_WEIGHT, MIN_PURITY = 10.0, 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for NULL or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def listed_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL where none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits.append((((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), rule, verdict))
    none = F.lit(None).cast("string")
    return (F.coalesce(*(F.when(fit, F.lit(rule)) for fit, rule, _ in fits), none),
            F.coalesce(*(F.when(fit, F.lit(verdict)) for fit, _, verdict in fits), none))


def _grow(urls: DataFrame) -> tuple[DataFrame, int]:
    """``host, path, template, labelled, good`` for each distinct host and path, and the depth of the tree."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = cut(urls.groupBy("host", "path")
               .agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
               .select("*", segments.alias("segments"), F.lit("").alias("template")))
    depth = 0
    while True:
        here = tree.withColumn("segment", F.get("segments", F.lit(depth)))
        children = here.filter("segment IS NOT NULL").groupBy("host", "template", "segment").agg(F.sum("n").alias("urls"))
        total = children.groupBy("host", "template").agg(F.sum("urls").alias("all_urls")).filter(F.col("all_urls") >= MIN_BRANCH_URLS)
        own = (F.col("urls") >= MIN_BRANCH_URLS) & (F.col("urls") >= MIN_BRANCH_SHARE * F.col("all_urls"))
        # Branches of their own are at most 1 / MIN_BRANCH_SHARE for each template; all other values are variable.
        split = cut(total.select("host", "template", F.lit(True).alias("split")))
        if split.isEmpty():
            return tree.select("host", "path", "template", "labelled", "good"), depth
        branches = children.join(total, ["host", "template"]).filter(own).select("host", "template", "segment", F.lit(True).alias("own"))
        longer = F.concat("template", F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise("*"))
        tree = cut(here.join(split, ["host", "template"], "left").join(branches, ["host", "template", "segment"], "left")
                   .withColumn("template", F.when(F.col("split") & F.col("segment").isNotNull(), longer).otherwise(F.col("template")))
                   .select(tree.columns))
        depth += 1


def _merge_up(leaves: DataFrame, depth: int) -> DataFrame:
    """``host, template, labelled, good`` of the branches that get a verdict: those that stand apart, and each host's rest.

    What is merged into a parent is compared with the parent's siblings in turn.
    """
    levels = F.size(F.split("template", "/")) - 1
    sums = [F.sum(c).alias(c) for c in ("labelled", "good")]
    nodes, judged = leaves.select("host", "template", "labelled", "good"), []
    for level in range(depth, 0, -1):
        here = nodes.filter(levels == level).withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))
        siblings = here.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"))
        rest, rest_good = F.col("all_labelled") - F.col("labelled"), F.col("all_good") - F.col("good")
        pooled = F.try_divide(F.col("all_good"), F.col("all_labelled"))
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(rest, F.lit(1))))
        apart = F.coalesce(F.abs(F.try_divide(F.col("good"), F.col("labelled")) - F.try_divide(rest_good, rest)) > DIFFERENT * error, F.lit(False))
        here = cut(here.join(siblings, ["host", "parent"]).withColumn("apart", apart))
        judged.append(here.filter("apart").select(nodes.columns))
        merged = here.filter("NOT apart").select("host", F.col("parent").alias("template"), "labelled", "good")
        nodes = nodes.filter(levels < level).unionByName(merged).groupBy("host", "template").agg(*sums)
    for branches in judged:
        nodes = nodes.unionByName(branches)
    return nodes


def path_templates(urls: DataFrame) -> DataFrame:
    """``host, path, template, purity`` for each distinct host and path.

    ``urls`` has ``host, path`` and ``good``: 1 or 0 for labelled pages, else
    NULL.  ``template`` is the branch that decides, ``/*`` at its end standing for
    all that was merged into it; ``purity`` is its smoothed share of good pages.
    """
    tree, depth = _grow(urls)
    leaves = cut(tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good")))
    overall = leaves.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("labelled")), F.lit(1.0)).alias("prior"))
    purity = (F.col("good") + PRIOR_WEIGHT * F.col("prior")) / (F.col("labelled") + PRIOR_WEIGHT)
    judged = (_merge_up(leaves, depth).crossJoin(F.broadcast(overall))  # the overall share is one row
              .select("host", F.col("template").alias("branch"), purity.alias("purity")))
    parts = F.split("template", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    verdicts = (leaves.select("host", "template", F.explode(above).alias("branch")).join(judged, ["host", "branch"])
                .groupBy("host", "template").agg(F.max_by(F.struct("branch", "purity"), F.length("branch")).alias("by")))
    name = F.when(F.col("by.branch") == F.col("template"), F.col("template")).otherwise(F.concat("by.branch", F.lit("/*")))
    return tree.join(verdicts, ["host", "template"]).select("host", "path", name.alias("template"), "by.purity")


def judge_urls(pages: DataFrame, labels: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of ``page_id, url``.

    ``labels`` has ``page_id, good`` (1 or 0) for some pages; a page with both is
    bad.  A listed rule decides where one fits; else the template does.  A URL
    that is NULL or has no ``://`` has an empty host and path, and all such
    pages form one branch.  Repeated pages are all returned and all count.
    """
    host, path = host_and_path(F.col("url"))
    parsed = cut(pages.select("page_id", host.alias("host"), path.alias("path")))
    known = labels.groupBy("page_id").agg(F.min("good").alias("good"))
    templates = path_templates(parsed.join(known, "page_id", "left"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return (parsed.join(templates, ["host", "path"], "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
                    "template", "purity"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by its URL; ``labels`` judges the page with the same id."""
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0).otherwise(1)
    labels = read(spark, root, "labels").select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return judge_urls(read(spark, root, "pages"), labels)
