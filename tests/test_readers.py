"""Panel and zone files as they are delivered; all of them are made up for the tests."""

from __future__ import annotations

import gzip
import json

import pytest

from lotshift import __main__ as command
from lotshift import jobs
from lotshift.schema import PANEL_SCHEMA
from lotshift.sources.tables import read_panel_csv

NAMES = [f.name for f in PANEL_SCHEMA if f.name != "src_row"]


def csv_file(path, names, *rows):
    """A file with the given columns; what a row does not name is NA."""
    lines = [",".join(names), *(",".join(str(row.get(n, "NA")) for n in names) for row in rows)]
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "wt") as f:
        f.write("\n".join(lines) + "\n")


def test_panel_files_with_columns_in_any_order(spark, tmp_path):
    folder = tmp_path / "of 2003"
    folder.mkdir()
    csv_file(folder / "b.csv", NAMES, {"year": 2004, "address": '"2 Main, ""rear""\nyard"'}, {"year": 2004, "bbl": "007"})
    csv_file(folder / "a.csv", ["more", *reversed(NAMES)], {"year": 2003, "address": '""', "bbl": "", "more": 1})
    csv_file(folder / "c.csv.gz", NAMES, {"year": 2005, "lat": 40.5})
    (folder / "d.csv").write_text("")
    found = read_panel_csv(spark, str(folder)).orderBy("src_row")
    assert found.columns == PANEL_SCHEMA.fieldNames()
    assert [(r.src_row, r.year, r.address, r.bbl, r.lat) for r in found.collect()] == [
        (1, 2003, "", None, None), (2, 2004, '2 Main, "rear"\nyard', None, None), (3, 2004, None, "007", None), (4, 2005, None, None, 40.5)]


def test_a_panel_file_without_a_column_is_named(spark, tmp_path):
    csv_file(tmp_path / "good.csv", NAMES, {"year": 2003})
    csv_file(tmp_path / "short.csv", NAMES[:-1], {"year": 2003})
    with pytest.raises(ValueError, match=f"short.csv lacks column {NAMES[-1]}"):
        read_panel_csv(spark, str(tmp_path))


def test_zone_files_keep_features_that_cannot_be_read(spark, tmp_path):
    ring = [[0, 0], [1, 0], [1, 1], [0, 0]]
    shapes = [("Polygon", [ring]), ("Point", [0, 0]), ("MultiPolygon", [[ring], [ring]]), ("Polygon", [[[0], [1, 0]]])]
    features = [{"type": "Feature", "properties": {"neighborhood": f"n{k}"}, "geometry": {"type": t, "coordinates": c}} for k, (t, c) in enumerate(shapes)]
    (tmp_path / "zones.json").write_text(json.dumps({"type": "FeatureCollection", "features": [*features, None]}, indent=1))
    found = jobs.load_zone_file(spark, str(tmp_path / "zones.json")).orderBy("zone_id").collect()
    assert [(r.zone_id, r.neighborhood, r.n_parts, r.min_lon) for r in found] == [(0, "n0", 1, 0.0), (1, "n1", 0, None), (2, "n2", 2, 0.0), (3, "n3", 0, None), (4, None, 0, None)]
    assert sorted(r.zone_id for r in spark.table("zone_file_rejects").collect()) == [1, 3, 4]


def test_reports_on_other_neighborhoods(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(command, "build_session", lambda: spark)
    monkeypatch.setattr(jobs, "run_all_reports", lambda s, folder, rules: asked.append((folder, rules)) or spark.range(1))
    command.main(["reports", "/data/panel", "--focus-zone", "Harlem", "--focus-zone", "East Village", "--stock-year", "2016"])
    (folder, rules), = asked
    assert (folder, rules.focus_zones, rules.stock_year, rules.borough) == ("/data/panel", ("Harlem", "East Village"), 2016, "MN")
