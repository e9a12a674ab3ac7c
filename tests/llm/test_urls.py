"""The tree of path templates against a plain recursive version, on made-up URLs."""

import math
import random
from collections import defaultdict

from rowkeeper.llm import urls

PAGES = "page_id long, url string, good int, template string, urls long"


def judge(spark, rows, labels=None):
    pages = spark.createDataFrame([(i, url, good, "own", 1) for i, url, good in rows], PAGES)
    labels = pages.select("page_id", "good").filter("good IS NOT NULL") if labels is None else labels
    return urls.judge_urls(pages, labels, rules=()).collect()


def test_branches_differ_below_many_levels(spark):
    rows = [(i, f"http://h.org/en/2024/05/{('ads', 'news')[i % 2]}/{i}", i % 2 if i < 200 else None) for i in range(400)]
    assert all(r.verdict == ("block", "allow")[r.page_id % 2] for r in judge(spark, rows))


def test_unlabelled_branch_is_not_pooled_with_one_that_stands_apart(spark):
    kinds = [("ads", 0), ("blog", 1), ("news", None)]
    rows = [(i, f"http://h.org/{kinds[i % 3][0]}/{i}", kinds[i % 3][1]) for i in range(300)]
    assert all(r.verdict == ("block", "allow", "allow")[r.page_id % 3] for r in judge(spark, rows))


def test_similar_branches_are_judged_together(spark):
    # No language of this host has enough bad pages to be blocked alone.
    rows = [(i, f"http://bad.org/l{i % 20}/{i}", 0 if i < 60 else None) for i in range(800)]
    rows += [(1000 + i, f"http://good.org/{i}", 1) for i in range(600)]
    assert all(r.verdict == ("block" if r.page_id < 1000 else "allow") for r in judge(spark, rows))


def plain(rows):
    """``page: (template, purity)`` by recursion."""
    hosts, prior = defaultdict(list), [good for _, _, good in rows if good is not None]
    prior = sum(prior) / len(prior)
    for page, url, good in rows:
        host, _, path = url.partition("://")[2].partition("/")
        hosts[host].append((page, [s for s in path.split("/") if s], good))
    out = {}
    purity = lambda labels: (sum(labels) + urls.PRIOR_WEIGHT * prior) / (len(labels) + urls.PRIOR_WEIGHT)

    def visit(template, depth, pages):
        """Decide the branches that stand apart below; return the labels and pages of all others."""
        below, rest = defaultdict(list), [p for p in pages if len(p[1]) <= depth]
        longer = [p for p in pages if len(p[1]) > depth]
        if len(longer) < urls.MIN_BRANCH_URLS:
            return [g for _, _, g in pages if g is not None], [p for p, _, _ in pages]
        sizes = defaultdict(int)
        for _, segments, _ in longer:
            sizes[segments[depth]] += 1
        for p in longer:
            own = sizes[p[1][depth]] >= max(urls.MIN_BRANCH_URLS, urls.MIN_BRANCH_SHARE * len(longer))
            below[p[1][depth] if own else "*"].append(p)
        parts = {s: visit(f"{template}/{s}", depth + 1, ps) for s, ps in below.items()}
        every = [g for labels, _ in parts.values() for g in labels]
        labels, members = [g for _, _, g in rest if g is not None], [p for p, _, _ in rest]
        for own, own_pages in parts.values():
            n, others = len(own), len(every) - len(own)
            share = sum(every) / len(every) if every else 0
            error = math.sqrt(share * (1 - share) * (1 / max(n, 1) + 1 / max(others, 1)))
            if n and others and abs(sum(own) / n - (sum(every) - sum(own)) / others) > urls.DIFFERENT * error:
                out.update(dict.fromkeys(own_pages, purity(own)))
            else:
                labels, members = labels + own, members + own_pages
        return labels, members

    for host, pages in hosts.items():
        labels, members = visit("", 0, pages)
        out.update(dict.fromkeys(members, purity(labels)))
    return out


def test_equals_plain_version(spark):
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        path = [rng.choice(["en", "fr", "de"]), *rng.choices(["a", "b", "c", str(i)], k=rng.randint(0, 5))]
        bad = 0.8 if path[:2] == ["en", "a"] or "c" in path[2:4] else 0.1
        rows.append((i, f"http://h{rng.randrange(2) * rng.randrange(9)}.org/" + "/".join(path), rng.choice([None, int(rng.random() > bad)])))
    want = plain(rows)
    got = {r.page_id: r.purity for r in judge(spark, rows)}
    assert len({round(p, 6) for p in want.values()}) > 5
    assert got.keys() == want.keys() and all(math.isclose(got[i], want[i]) for i in want)


def test_odd_urls_and_repeated_pages(spark):
    rows = [(1, None, 1), (1, None, 1), (2, "", None), (3, "http://", 0), (4, "http:///" + "x/" * 3000, None), (None, "http://h/a", 1)]
    got = judge(spark, rows)
    assert len(got) == len(rows) and all(r.verdict in ("allow", "block") for r in got)
