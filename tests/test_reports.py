"""Drill-down report jobs on real tables against a brute-force Python computation."""

from __future__ import annotations

import urllib.parse

from revlens.plans import app_job, learning, reports


def _decode(tag: str) -> str:
    try:
        return urllib.parse.unquote(tag, errors="strict")
    except UnicodeDecodeError:
        return tag


def _resolve(report_rows, candidates, limit=4):
    apps = sorted({r["app_name"] for r in report_rows})
    kept = []
    for cand in candidates:
        matches = [a for a in apps if cand.lower() in _decode(a).lower()]
        if matches:
            kept.append((cand, matches[0]))
        if len(kept) == limit:
            break
    return kept


def _brute_force(report_rows, candidates, rating, k=5, limit=4):
    kept = _resolve(report_rows, candidates, limit)
    out = []
    for cand, tag in kept:
        rows = [r for r in report_rows if r["app_name"] == tag and r["rating"] == rating and r["rank"] <= k]
        if rows:
            out += [(cand, _decode(tag), r["rank"], r["bigram"], r["count"]) for r in rows]
        else:
            out.append((cand, _decode(tag), None, None, None))
    return sorted(out, key=repr)


def test_drilldowns_match_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    report_rows = app_job.app_top_bigrams(spark, root).collect()
    for job, rating in ((reports.app_pain_points_top5, 1), (reports.app_success_factors_top5, 5)):
        got = sorted((tuple(r) for r in job(spark, root).collect()), key=repr)
        assert got == _brute_force(report_rows, reports.DEFAULT_CANDIDATES, rating)
    resolved = [tuple(r) for r in reports.resolve_report_apps(spark, root).orderBy("position").collect()]
    assert resolved == [(i + 1, c, _decode(t)) for i, (c, t) in enumerate(_resolve(report_rows, reports.DEFAULT_CANDIDATES))]


def test_low_drivers_lean_to_low_ratings(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    drivers = learning.driver_bigram_weights(spark, root, top=20).collect()
    counts = {}
    for r in app_job.bigram_counts_by_app_rating(spark, root).collect():
        if r["rating"] is not None:
            low, high = counts.get(r["bigram"], (0, 0))
            counts[r["bigram"]] = (low + r["count"] * (r["rating"] <= 2), high + r["count"] * (r["rating"] >= 4))

    def low_share(direction):
        shares = [counts[d["bigram"]][0] / max(1, sum(counts[d["bigram"]])) for d in drivers if d["direction"] == direction and d["bigram"] in counts]
        return sum(shares) / len(shares)

    assert low_share("low") > 0.5 > low_share("high")
