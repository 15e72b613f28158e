"""Yearly files that are published again, against a plain reading of small made-up files."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict

import pytest

from beatgrid import config
from beatgrid.plans import yearly_job
from beatgrid.sources import raw_files
from beatgrid.sources.raw_files import RAW_CSV_COLUMNS

SCHEMA = "file_id long, source_year int, release int, content string"
FULL = "fecha,franja,barrio,comuna,tipo,subtipo,uso_arma,uso_moto,latitud,longitud,cantidad"
FILES = [
    (1, 2023, 1, f"{FULL}\n2023-01-02,5,Palermo,14,Robo,a,SI,NO,-34.58,-58.42,2\n2023-01-02,5,Palermo,14,Robo,a,SI,NO,-34.58,-58.42,2\n"),
    (2, 2023, 2, "﻿anio,tipo,subtipo,uso_arma,uso_moto,latitud,longitud,cantidad,fecha,franja,barrio,comuna\r\n"
                 '2023,Robo,a,SI,NO,-34.58,-58.42,2,2023-01-02,5,Palermo,14\r\n2023,Robo,"a ""b"", c\nd",NO,NO,0,0,,2023-03-04,7,BOCA,4\r\n'),
    (3, 2023, 2, f"{FULL}\n" + "2023-01-02,5,Palermo,14,Robo,a,SI,NO,-34.58,-58.42,2\n" * 3 + "2023-02-30,5,Palermo,14,Robo,a,SI,NO,0,0,1\n"),
    (4, 2022, 1, "fecha,franja,barrio,comuna,tipo,uso_arma,latitud,longitud,cantidad\n2022-05-01,23,Boca,4,S/D,NO,0,0,\n2022-05-01,23,Boca,4,NULL,NO,0,0,S/D\n"),
]


def expected(files: list[tuple]) -> Counter:
    """Year, copy, first release and day of the lines that stay."""
    releases, result = defaultdict(lambda: defaultdict(Counter)), Counter()
    for _, year, release, content in files:
        for row in csv.DictReader(io.StringIO(content.removeprefix("﻿"), newline="")):
            values = tuple(None if row.get(c) in config.NULL_TOKENS else row.get(c) for c in RAW_CSV_COLUMNS)
            releases[year][release][values] += 1
    for year, counts in releases.items():
        for values, n in counts[max(counts)].items():
            for copy in range(1, n + 1):
                if values[0] != "2023-02-30":
                    result[year, copy, min(r for r, c in counts.items() if c[values] >= copy), values[0], values[5]] += 1
    return result


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("BOCA", "LA BOCA")], "alias string, zone string")


def _rows(incidents) -> Counter:
    return Counter((r.source_year, r.copy, r.first_release, str(r.date), r.subcategory) for r in incidents.collect())


def test_releases_replace_their_own_year(spark, aliases, tmp_path):
    out = str(tmp_path / "staged")
    first = yearly_job.load_releases(spark, spark.createDataFrame([FILES[0], FILES[3]], SCHEMA), aliases, out)
    staged = yearly_job.current_incidents(spark.read.parquet(first["incidents"]))
    assert _rows(staged) == expected([FILES[0], FILES[3]])
    ids = {r.report_id for r in staged.collect()}
    before = {p for p in (tmp_path / "staged/incidents").rglob("*.parquet")}

    files = spark.createDataFrame(FILES[::-1], SCHEMA)
    paths = yearly_job.load_releases(spark, files, aliases, out)
    staged = yearly_job.current_incidents(spark.read.parquet(paths["incidents"]))
    assert _rows(staged) == expected(FILES)
    new = [r.report_id for r in staged.collect()]
    assert len(set(new)) == len(new) and ids <= set(new)
    added = {p for p in (tmp_path / "staged/incidents").rglob("*.parquet")} - before
    assert added and all("source_year=2023/release=2" in str(p) for p in added)
    assert spark.read.json(paths["quality_report"]).first().rows_total == 6
    assert sum(r.n for r in spark.read.parquet(paths["daily_totals"]).collect()) == sum(r.qty for r in staged.collect())
    assert yearly_job.load_releases(spark, files, aliases, out) == {}


def test_lines_keep_their_ids_from_read_to_read(spark, tmp_path):
    for number, year, release, content in FILES[2:]:
        (tmp_path / f"reports_{year}.csv").write_text(content, encoding="utf-8", newline="")
    paths = sorted(map(str, tmp_path.glob("*.csv")))
    alone = [{r.report_id for r in raw_files.read_incident_csv(spark, [p]).collect()} for p in paths]
    together = {r.report_id for r in raw_files.read_incident_csv(spark, paths).collect()}
    assert list(map(len, alone)) == [2, 4] and alone[0] | alone[1] == together and len(together) == 6
