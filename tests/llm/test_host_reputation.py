"""Host reputation against a plain loop over its levels; all hosts are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.url_filter import host_reputation, public_suffix, registered_domain


def test_registered_domains(spark):
    want = {
        "a.b.example.org": ("org", "example.org"), "x.shop.co.uk": ("co.uk", "shop.co.uk"), "shop.de": ("de", "shop.de"), "co.uk": ("co.uk", "co.uk"),
        "org": ("org", "org"), "192.0.2.7": ("", "192.0.2.7"), "192.0.2.7:80": ("", "192.0.2.7:80"), "[2001:db8::1]": ("", "[2001:db8::1]"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(name,) for name in want], "host string")
    got = hosts.select("host", public_suffix(F.col("host")), registered_domain(F.col("host"))).collect()
    assert {row[0]: (row[1], row[2]) for row in got} == want


def _rates(hosts):
    """{host: (a, b)} of each host's beta posterior; ``hosts`` maps (suffix, domain, host) to (pages, bad)."""
    pages, bad = (sum(counts) for counts in zip(*hosts.values(), strict=True))
    known = {(): ((bad + 1) / (pages + 2), pages + 2)}
    for level in (1, 2, 3):
        groups = defaultdict(lambda: [0, 0])
        for key, (n, k) in hosts.items():
            groups[key[:level]][0] += n
            groups[key[:level]][1] += k
        excess = scale = 0
        for key, (n, k) in groups.items():
            rate = known[key[:-1]][0]
            excess += (k - n * rate) ** 2 - n * rate * (1 - rate)
            scale += (n - 1) * n * rate * (1 - rate)
        strength = 1 / (min(0.5, max(0.001, excess / scale)) if scale > 0 else 0.001) - 1
        found = {}
        for key, (n, k) in groups.items():
            rate, total = known[key[:-1]]
            found[key] = (rate * min(strength, total) + k, (1 - rate) * min(strength, total) + n - k)
        known = {key: (a / (a + b), a + b) for key, (a, b) in found.items()}
    return {key[-1]: posterior for key, posterior in found.items()}


def test_reputation_matches_a_plain_loop(spark):
    draw, hosts = random.Random(3), {}
    for d in range(40):
        suffix = ("org", "co.uk", "de")[d % 3]
        rate = draw.betavariate(1, 3)
        for h in range(draw.randint(1, 6)):
            pages = draw.choice([0, 1, 5, 80])
            hosts[suffix, f"d{d}.{suffix}", f"h{h}.d{d}.{suffix}"] = (pages, sum(draw.random() < rate for _ in range(pages)))
    rows = spark.createDataFrame([(key[-1], *counts) for key, counts in hosts.items()], "host string, n_pages bigint, n_bad bigint")
    got = {r.host: r for r in host_reputation(rows, limit=0.3, confidence=0.95).collect()}
    x = (np.arange(200_000) + 0.5) / 200_000
    want = _rates(hosts)
    assert set(got) == set(want)
    for name, (a, b) in want.items():
        assert got[name].bad_rate == pytest.approx(a / (a + b))
        density = np.exp((a - 1) * np.log(x) + (b - 1) * np.log1p(-x) - max((a - 1) * np.log(x) + (b - 1) * np.log1p(-x)))
        above = density[x > 0.3].sum() / density.sum()
        assert got[name].blocked == (above >= 0.95) or abs(above - 0.95) < 1e-3
    assert 0 < sum(r.blocked for r in got.values()) < len(got)
