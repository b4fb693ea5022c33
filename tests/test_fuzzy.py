"""Fuzzy company matching against a brute-force comparison of every pair."""

from __future__ import annotations

import random

from hiremap.operators.fuzzy import candidate_pairs, fuzzy_match_company


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute(offers, sites, min_score):
    best = {}
    for oid, oname, ocp, occ in offers:
        for siret, siren, sname, scp, scc in sites:
            same_place = (ocp is not None and ocp == scp) or (occ is not None and occ == scc)
            if not same_place:
                continue
            longer = max(len(oname), len(sname))
            ed = _lev(oname, sname)
            if 5 * ed > longer:
                continue
            score = 1.0 - ed / longer
            cand = (-score, siret, siren)
            if oid not in best or cand < best[oid]:
                best[oid] = cand
    return sorted((oid, s, n, round(-neg, 9)) for oid, (neg, s, n) in best.items())


def _mutate(rng, name, edits):
    chars = list(name)
    for _ in range(edits):
        op = rng.choice("sid")
        pos = rng.randrange(len(chars) + (op == "i")) if chars else 0
        if op == "s" and chars:
            chars[pos] = rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ ")
        elif op == "d" and chars:
            chars.pop(pos)
        else:
            chars.insert(pos, rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return "".join(chars).strip() or "X"


def test_matches_brute_force(spark):
    rng = random.Random(7)
    words = ["DATA", "CONSEIL", "BELVILLE", "PRE", "MONT", "AU", "ANALYTICS", "X", "NORD", "GROUPE"]
    # Made-up register sites and offers: names near, far and identical, shared
    # places, sites without a postal code, offers known only by commune.
    sites, offers = [], []
    for i in range(120):
        name = " ".join(rng.sample(words, rng.randint(1, 3)))
        cp = rng.choice(["75001", "42000", "69003", None])
        cc = rng.choice(["75101", "42218", "69383", None])
        sites.append((f"{10000000000000 + i}", f"{100000000 + i // 3}", name, cp, cc))
    for i in range(150):
        base = rng.choice(sites)[2]
        name = _mutate(rng, base, rng.choice([0, 0, 1, 2, 4]))
        cp = rng.choice(["75001", "42000", "69003", None])
        cc = rng.choice(["75101", "42218", None])
        offers.append((f"O{i:04d}", name, cp, cc))
    o_df = spark.createDataFrame(offers, "offre_id string, name string, code_postal string, code_commune string")
    s_df = spark.createDataFrame(
        sites, "siret string, siren string, name string, code_postal string, code_commune string"
    )
    got = sorted(
        (r["offre_id"], r["siret"], r["siren"], round(r["score"], 9))
        for r in fuzzy_match_company(o_df, s_df).collect()
    )
    expected = _brute(offers, sites, 0.8)
    assert got == expected
    assert len(expected) > 20


def test_short_names_and_ties(spark):
    offers = [("A", "AB", "1", None), ("B", "ABCDE", "1", None), ("C", "ZZZZ", "2", None)]
    sites = [
        ("3", "30", "AB", "1", None),
        ("2", "20", "ABCDF", "1", None),
        ("1", "10", "ABCDX", "1", None),
        ("4", "40", "ZZZZ", None, "9"),
    ]
    o_df = spark.createDataFrame(offers, "offre_id string, name string, code_postal string, code_commune string")
    s_df = spark.createDataFrame(sites, "siret string, siren string, name string, code_postal string, code_commune string")
    got = sorted(tuple(r)[:3] for r in fuzzy_match_company(o_df, s_df).collect())
    # ABCDE is at distance 1 of both ABCDF and ABCDX: the lowest SIRET wins.
    assert got == [("A", "3", "30"), ("B", "1", "10")]


def test_one_very_common_name_in_one_place(spark):
    # Made-up chain with 3000 sites in one town, and as many offers that misspell it.
    sites = spark.range(3000).selectExpr(
        "cast(10000 + id as string) siret", "'7' siren", "'BOULANGERIE' name", "'75001' code_postal", "'75101' code_commune"
    )
    offers = spark.range(3000).selectExpr(
        "cast(id as string) offre_id", "'BOULANGERIES' name", "'75001' code_postal", "cast(null as string) code_commune"
    )
    got = fuzzy_match_company(offers, sites)
    assert got.count() == 3000
    assert [tuple(r) for r in got.select("siret", "siren").distinct().collect()] == [("10000", "7")]


def test_names_of_a_large_city_are_compared_by_shared_pieces(spark):
    # Made-up names that share common words, all in one city.
    rng = random.Random(3)
    common = ["GROUPE", "CONSEIL", "DATA", "SERVICES", "FRANCE", "SOLUTIONS"]
    own = ["".join(rng.choices("ABCDEILMNORSTU", k=rng.randint(4, 9))) for _ in range(400)]
    sites = sorted({f"{rng.choice(common)} {rng.choice(own)}" for _ in range(600)})
    offers = sorted({_mutate(rng, rng.choice(sites), rng.randint(0, 3)) for _ in range(300)})
    o_names = spark.createDataFrame([("cp", "75001", n) for n in offers], "kind string, code string, oname string")
    s_names = spark.createDataFrame([("cp", "75001", n) for n in sites], "kind string, code string, sname string")
    found = {(r.oname, r.sname) for r in candidate_pairs(o_names, s_names, 0.8).collect()}
    assert {(o, s) for o in offers for s in sites if 5 * _lev(o, s) <= max(len(o), len(s))} <= found
    assert len(found) < len(offers) * len(sites) / 5


def test_only_accepted_pairs_leave_the_comparison(spark):
    # Made-up names of one city that all begin alike.
    rng = random.Random(5)
    sites = sorted({f"SOCIETE {''.join(rng.choices('ABCDEILMNORSTU', k=rng.randint(3, 14)))}" for _ in range(300)})
    offers = sorted({_mutate(rng, rng.choice(sites), rng.randint(0, 5)) for _ in range(200)})
    o_names = spark.createDataFrame([("cp", "75001", n) for n in offers], "kind string, code string, oname string")
    s_names = spark.createDataFrame([("cp", "75001", n) for n in sites], "kind string, code string, sname string")
    found = sorted((r.oname, r.sname) for r in candidate_pairs(o_names, s_names, 0.8).collect())
    assert found == sorted((o, s) for o in offers for s in sites if 5 * _lev(o, s) <= max(len(o), len(s)))


def test_names_to_compare_are_never_broadcast(spark, scratch):
    # Made-up names that take over 10 MB once they are spread over lengths, from a table of a few hundred KB.
    spark.range(40000).write.parquet(f"{scratch}/ids")
    ids = spark.read.parquet(f"{scratch}/ids")
    place = ["cast(id % 2000 as string) code_postal", "cast(null as string) code_commune"]
    offers = ids.selectExpr("cast(id as string) offre_id", "concat('ENTREPRISE ', upper(sha1(cast(id as string)))) name", *place)
    sites = offers.selectExpr("offre_id siret", "offre_id siren", "name", "code_postal", "code_commune")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "10m")
    try:
        found = fuzzy_match_company(offers, sites)
        assert found.where("offre_id = siret and score = 1").count() == 40000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
