"""Approximate, sampled and text analyses, checked against brute-force versions."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
import pytest

from martlet.functions.text import folded_text, place_key
from martlet.plans import analytics as A
from martlet.plans import quality as Q
from tests.oracle import duck


def test_approx_distinct_within_bounds(spark, odd_dir):
    exact = {(r.table_name, r.column_name): r for r in Q.column_profile(spark, odd_dir).collect()}
    for r in Q.approx_distinct_profile(spark, odd_dir).collect():
        e = exact[(r.table_name, r.column_name)]
        assert r.row_count == e.row_count and r.null_count == e.null_count
        assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count + 2


def test_column_profile_counts_match_sql(spark, odd_dir):
    con = duck(odd_dir)
    got = {(r.table_name, r.column_name): r for r in Q.column_profile(spark, odd_dir).collect()}
    for (t, c), r in got.items():
        rows, nulls, distinct, lo, hi = con.execute(
            f"SELECT COUNT(*), COUNT(*) - COUNT({c}), COUNT(DISTINCT {c}), MIN({c}), MAX({c}) FROM {t}"
        ).fetchone()
        assert (r.row_count, r.null_count, r.distinct_count) == (rows, nulls, distinct), (t, c)
        if isinstance(lo, (int, str)) and not isinstance(lo, bool):
            assert (r.min_value, r.max_value) == (str(lo), str(hi)), (t, c)


def test_approx_monthly_persons(spark, odd_dir):
    exact = dict(duck(odd_dir).execute(A.PERSON_MONTHS_EXACT_SQL).fetchall())
    got = A.approx_monthly_persons(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.month]
        assert abs(r.approx_persons - e) <= 0.03 * e + 2


def test_delivery_quantiles_rank_bounds(spark, odd_dir):
    values = duck(odd_dir).execute(A.DELIVERY_HOURS_SQL).df()
    got = A.delivery_time_quantiles(spark, odd_dir).collect()
    by_state = {k: sorted(g["h"]) for k, g in values.groupby("customer_state", dropna=False)}
    for r in got:
        key = r.customer_state if r.customer_state is not None else next(
            k for k in by_state if not isinstance(k, str))
        vals = by_state[key]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] - 1e-6 <= v <= vals[hi - 1] + 1e-6


def test_sample_is_stratified_and_reproducible(spark, sf001):
    first = A.sample_orders_by_state(spark, sf001)
    a = sorted(map(tuple, first.collect()))
    b = sorted(map(tuple, A.sample_orders_by_state(spark, sf001).repartition(3).collect()))
    assert a == b
    assert len({r[0] for r in a}) == len(a)
    pop = duck(sf001).execute(A.STATE_POPULATION_SQL).fetchall()
    counts = pd.Series([r[1] for r in a], dtype="object").value_counts(dropna=False)
    for state, n in pop:
        k = int(counts.get(state, 0)) if state is not None else int(sum(1 for r in a if r[1] is None))
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_place_key_laws():
    # Spellings made up for the test: case, accents, decomposed form and spaces vary.
    same = ["São Paulo", "sao paulo", "  SÃO   PAULO ", unicodedata.normalize("NFD", "São Paulo")]
    assert {place_key(s) for s in same} == {"sao paulo"}
    assert place_key(None) is None


def test_city_normalization_matches_brute_force(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/customers.parquet")
    pdf["key"] = pdf["customer_city"].map(lambda s: place_key(s) if isinstance(s, str) else None)
    want = {}
    for (state, key), g in pdf.groupby(["customer_state", "key"], dropna=False):
        state = state if isinstance(state, str) else None
        key = key if isinstance(key, str) else None
        want[(state, key)] = (g["customer_city"].dropna().nunique(), g["customer_id"].dropna().nunique(),
                              g["customer_unique_id"].dropna().nunique())
    got = {(r.customer_state, r.city_key): (r.spellings, r.customers, r.persons)
           for r in A.city_name_normalization(spark, odd_dir).collect()}
    assert got == want


def _terms(text: str) -> list[str]:
    out, cur = [], []
    for ch in text:
        if unicodedata.category(ch)[0] in ("L", "M"):
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def test_review_terms_match_brute_force(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/reviews.parquet").drop_duplicates()
    occ, used = {}, {}
    for score, msg in zip(pdf["review_score"], pdf["review_comment_message"]):
        if not isinstance(msg, str) or not msg.strip():
            continue
        toks = _terms(folded_text(msg))
        for t in toks:
            occ[(score, t)] = occ.get((score, t), 0) + 1
        for t in set(toks):
            used[(score, t)] = used.get((score, t), 0) + 1
    want = []
    for s in sorted({k[0] for k in occ}):
        terms = sorted((-n, t) for (sc, t), n in occ.items() if sc == s)[:20]
        want += [(s, i + 1, t, -n, used[(s, t)]) for i, (n, t) in enumerate(terms)]
    got = sorted(tuple(r) for r in A.review_text_terms(spark, odd_dir).collect())
    assert got == sorted(want)


def test_daily_anomalies_match_brute_force(spark, odd_dir):
    frame = duck(odd_dir).execute(A.DAILY_REVENUE_SQL).df()
    daily = pd.Series(frame["rev"].values, index=pd.to_datetime(frame["day"]).dt.date)
    days = pd.date_range(daily.index.min(), daily.index.max(), freq="D").date
    series = pd.Series([float(daily.get(d, 0)) for d in days], index=days)
    want = {}
    for i in range(28, len(series)):
        past = series.iloc[i - 28:i]
        std = past.std(ddof=1)
        if std > 0:
            z = (series.iloc[i] - past.mean()) / std
            if abs(z) >= 3:
                want[series.index[i]] = z
    got = {r.day: r.z for r in A.daily_revenue_anomalies(spark, odd_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) < 1e-6 for d in got)
