"""Raw file readers and sinks: exact round trips on small files the test writes."""

from __future__ import annotations

import json
import os
import tempfile
import tracemalloc

import pyarrow as pa

from beatgrid.operators import boundaries, cleaning
from beatgrid.operators.planning import plan_export_rows
from beatgrid.sources import raw_files


def test_read_yearly_csv(spark):
    folder = tempfile.mkdtemp(prefix="beatgrid-csv-")
    header = "fecha,franja,barrio,comuna,tipo,subtipo,uso_arma,uso_moto,latitud,longitud,cantidad"
    # Made-up report lines; the 2022 file lacks two columns, as older files do.
    with open(os.path.join(folder, "delitos_2023.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n2023-01-02,5,Palermo,14,Robo,a,SI,NO,-34.58,-58.42,2\n2023-02-30,5,Palermo,14,Robo,a,SI,NO,0,0,1\n")
    with open(os.path.join(folder, "delitos_2022.csv"), "w", encoding="utf-8") as f:
        f.write("fecha,franja,barrio,comuna,tipo,uso_arma,latitud,longitud,cantidad\n2022-05-01,23,Boca,4,Hurto,NO,0,0,\n")
    raw = raw_files.read_incident_csv(spark, [os.path.join(folder, n) for n in ("delitos_2022.csv", "delitos_2023.csv")])
    rows = sorted((r.source_year, r.date, r.subcategory, r.motorbike_used) for r in raw.collect())
    assert rows == [(2022, "2022-05-01", None, None), (2023, "2023-01-02", "a", "NO"), (2023, "2023-02-30", "a", "NO")]
    aliases = spark.createDataFrame([("BOCA", "LA BOCA")], "alias string, zone string")
    clean = sorted((r.zone, r.qty) for r in cleaning.clean_incidents(raw, aliases).collect())
    assert clean == [("LA BOCA", 1), ("PALERMO", 2)]


def test_files_become_text_one_at_a_time():
    text = "fecha,barrio\n" + "2024-01-02,Palermo\n" * 20_000  # made-up file of 0.4 MB
    batch = pa.record_batch({"content": [text] * 40})
    tracemalloc.start()
    try:
        lines = sum(len(b) for b in raw_files.parse_files(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lines == 40 * 20_000 and peak < 20 * len(text)
