"""Registry snapshot sources: Latin-1 text and ZIP archives keep accents, leading zeros and row order."""

from __future__ import annotations

import zipfile

from tendertrace.sources import read_sanction_snapshots
from tendertrace.sources.sanctions import REGISTRY_HEADERS

HEADER = ";".join(list(REGISTRY_HEADERS)[:10])
# Made-up registry lines for the test.
LINES = [
    'J;00012345000199;"CONSTRUÇÕES SÃO JOÃO; LTDA";;001;Inidoneidade;01/02/2015;;ÓRGÃO X;PB',
    "F;***.123.456-**;JOSÉ DA SILVA;;002;Suspensão;03/04/2016;03/04/2017;ÓRGÃO Y;SP",
]


def _write(path, lines):
    path.write_bytes(("\n".join([HEADER, *lines]) + "\n").encode("ISO-8859-1"))


def test_latin1_text_round_trip(spark, tmp_path):
    _write(tmp_path / "ceis.csv", LINES)
    rows = sorted(read_sanction_snapshots(spark, str(tmp_path / "ceis.csv")).collect(), key=lambda r: r.numero_processo)
    assert rows[0].cpf_cnpj_sancionado == "00012345000199"
    assert rows[0].nome_informado_orgao == "CONSTRUÇÕES SÃO JOÃO; LTDA"
    assert rows[1].orgao_sancionador == "ÓRGÃO Y"
    assert rows[0].valor_multa is None


def test_zip_archives_number_rows_in_file_order(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    text = tmp_path / "inner.csv"
    _write(text, LINES)
    with zipfile.ZipFile(folder / "20150101_CEIS.zip", "w") as archive:
        archive.write(text, "20150101_CEIS.csv")
    rows = read_sanction_snapshots(spark, str(folder), fmt="zip").orderBy("source_row").collect()
    assert [r.source_row for r in rows] == [1, 2]
    assert rows[0].nome_informado_orgao == "CONSTRUÇÕES SÃO JOÃO; LTDA"
    assert rows[1].cpf_cnpj_sancionado == "***.123.456-**"


def test_files_with_other_column_orders_are_read_by_name(spark, tmp_path):
    folder = tmp_path / "snapshots"
    folder.mkdir()
    _write(folder / "a.csv", LINES[:1])
    # Made-up registry line with its columns in reverse.
    turned = [";".join(reversed(x.split(";"))) for x in (HEADER, LINES[1])]
    (folder / "b.csv").write_bytes(("\n".join(turned) + "\n").encode("ISO-8859-1"))
    rows = {r.numero_processo: r for r in read_sanction_snapshots(spark, str(folder)).collect()}
    assert rows["001"].cpf_cnpj_sancionado == "00012345000199"
    assert rows["002"].cpf_cnpj_sancionado == "***.123.456-**" and rows["002"].data_inicio_sancao == "03/04/2016"
