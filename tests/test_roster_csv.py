"""The candidate list from CSV files. All names are made up for the tests."""

from collections import Counter

import pytest

from hustings.__main__ import main
from hustings.sources.roster_csv import import_roster, read_roster_csv
from hustings.sources.tables import roster_scan

HEADER = "Name,State,Electorate,Party,Screen_Name,Gender,Comments"
ROWS = '''"Marlo, Ann",NMK,Seat One,"The ""Real"" Party",AnnMarlo,F,
 Bo Tarn ,EHV,Seat Two,Greens,BoTarn,,"two
lines, one note"
Bo Tarn,EHV,Seat Two,Greens,BoTarn,M,other note
Bo Tarn,EHV,Seat Two,Greens,botarn,,
"Cy
Dell",EHV,Seat Two,Greens,CyDell,,
Di Ek,EHV,Seat Two,Greens,NF,,
Di Ek,EHV,Seat Two,Greens,NF,,
Ed Fu,EHV,,Greens,NF,,
Gil Ho,EHV,Seat Two
'''
EXPECTED = Counter({
    ("Marlo, Ann", "NMK", "Seat One", 'The "Real" Party', "AnnMarlo", "accepted"): 1,
    ("Bo Tarn", "EHV", "Seat Two", "Greens", "BoTarn", "accepted"): 1,
    ("Bo Tarn", "EHV", "Seat Two", "Greens", "BoTarn", "repeat"): 1,
    ("Bo Tarn", "EHV", "Seat Two", "Greens", "botarn", "accepted"): 1,
    ("Cy\nDell", "EHV", "Seat Two", "Greens", "CyDell", "accepted"): 1,
    ("Di Ek", "EHV", "Seat Two", "Greens", "NF", "placeholder"): 2,
    ("Ed Fu", "EHV", None, "Greens", "NF", "missing"): 1,
    ("Gil Ho", "EHV", "Seat Two", None, None, "missing"): 1,
})


@pytest.mark.parametrize("start", ["", "﻿"], ids=["plain", "byte-order-mark"])
def test_every_row_is_stored_once(spark, tmp_path, start):
    path = tmp_path / "candidates.csv"
    path.write_text(f"{start}{HEADER}\n{ROWS}", encoding="utf-8")
    stored = import_roster(spark, str(path), str(tmp_path / "store"))
    assert Counter(map(tuple, stored.collect())) == EXPECTED
    accepted = {tuple(r) for r in stored.where("status = 'accepted'").drop("status").collect()}
    scanned = roster_scan(read_roster_csv(spark, str(path))).select("name", "home_region", "electorate", "party", "handle")
    assert accepted == {tuple(r) for r in scanned.collect()} and scanned.count() == len(accepted)


def test_list_without_candidates(spark, tmp_path):
    (tmp_path / "empty.csv").write_text(HEADER + "\n")
    assert import_roster(spark, str(tmp_path / "empty.csv"), str(tmp_path / "store")).count() == 0


def test_backfill_command_takes_candidates_from_a_file(spark, small, tmp_path):
    chosen = roster_scan(spark.read.parquet(f"{small}/roster.parquet")).orderBy("handle").limit(3).collect()
    lines = [f'"{r.name}",{r.home_region},"{r.electorate}","{r.party}",{r.handle},,' for r in chosen]
    (tmp_path / "three.csv").write_text("\n".join([HEADER, *lines, "No One,NMK,Seat,Party,NF,,"]))
    main(["backfill", "--tables", small, "--store", str(tmp_path / "store"), "--roster-csv", str(tmp_path / "three.csv")])
    named = {r.handle.lower() for r in chosen}
    posts = spark.read.parquet(str(tmp_path / "store/mentions/version=000001")).select("mentions", "id").collect()
    assert any(named & {m.lower() for m in p.mentions} for p in posts)
    everyone = spark.read.parquet(f"{small}/post_archive.parquet").select("id_str").distinct().count()
    assert 0 < len(posts) < everyone / 2
    assert spark.read.parquet(str(tmp_path / "store/candidates_set_aside/version=000001")).count() == 1
