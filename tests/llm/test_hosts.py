"""Host verdicts of the quality rules against a plain computation, on made-up documents."""

import statistics

from rowkeeper.llm import quality

GOOD = " ".join(f"word{i}" for i in range(60))


def test_host_verdicts(spark):
    # (documents, failing ones): clean, bad, small and bad, equal rates, just below and above the limit, no host.
    hosts = {"a": (40, 0), "b": (40, 38), "c": (1, 1), "d": (20, 10), "e": (40, 20), "f": (60, 29), "g": (60, 34), None: (9, 9)}
    rows = [(i, "short" if i < bad else GOOD, host, "x") for host, (n, bad) in hosts.items() for i in range(n)]
    rates = [bad / n for n, bad in hosts.values()]
    mean = sum(b for _, b in hosts.values()) / sum(n for n, _ in hosts.values())
    weight = min(1000.0, max(1.0, mean * (1 - mean) / statistics.variance(rates) - 1))
    rejected = {host for host, (n, bad) in hosts.items() if (bad + mean * weight) / (n + weight) > quality.MAX_HOST_FAILURES}
    assert {"b", None} <= rejected and not rejected & {"a", "d"}
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string, host string"))
    want = {host: 0 if host in rejected else n - bad for host, (n, bad) in hosts.items()}
    kept = dict.fromkeys(hosts, 0)
    assert got.count() == len(rows)
    names = {round((bad + mean * weight) / (n + weight), 9): host for host, (n, bad) in hosts.items()}
    for r in got.filter("kept").collect():
        kept[names[round(r.host_failures, 9)]] += 1
    assert kept == want
