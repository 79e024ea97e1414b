"""Raw CSV files are read by the names in their headers."""

import pytest

from curul.schema import RAW_COLUMNS
from curul.sources.snapshots import read_raw_csv


def test_columns_follow_the_header_whatever_their_order(spark, tmp_path):
    # Rows made up for this test; the second file has the region column and lacks most others.
    names = RAW_COLUMNS[::-1]
    first = tmp_path / "run_ts=20260101_000000" / "term=LXVI"
    second = tmp_path / "run_ts=20260101_000000" / "term=LXV"
    first.mkdir(parents=True)
    second.mkdir()
    (first / "a.csv").write_text(",".join(f'"{c}"' for c in names) + "\n" + ",".join(f'" {c} ""x""\n,"' for c in names) + "\n", encoding="utf-8")
    (second / "b.csv").write_text('region_de_eleccion,legislatura_num,referencia,new\n"Entidad: Jalisco",65,007,1\n,65,N/A,1\n', encoding="utf-8")
    rows = {(r["term"], r["region_de_eleccion"]): r for r in read_raw_csv(spark, str(tmp_path), region=True).collect()}
    assert len(rows) == 3
    assert all(rows["LXVI", None][c] == f' {c} "x"\n,' for c in RAW_COLUMNS)
    jalisco = rows["LXV", "Entidad: Jalisco"]
    assert (jalisco["referencia"], jalisco["legislatura_num"], jalisco["nombre"], jalisco["run_ts"]) == ("007", "65", None, "20260101_000000")
    assert rows["LXV", None]["referencia"] is None


def test_a_file_without_a_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2\n", encoding="utf-8")
    with pytest.raises(ValueError, match="header"):
        read_raw_csv(spark, str(tmp_path))
