"""Typed JDBC reads split by fiscal year, through an embedded in-process Derby database."""

from __future__ import annotations

from pyspark.sql import functions as F

from tendertrace.sources import read_jdbc_table

from builders import commitment, table
from helpers import rows_of


def test_jdbc_round_trip_keeps_types_and_leading_zeros(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path / 'db'};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [commitment(ug="000123", year=2003 + i % 16, num=f"{i:06d}", credor="00012345000199", name="JOSÉ & CIA")
            for i in range(40)]
    src = table(spark, "empenhos", rows)
    src.write.jdbc(url, "empenhos", mode="errorifexists", properties=props)
    got = read_jdbc_table(spark, url, "empenhos", props, "dt_Ano", 2003, 2018, 4)
    assert got.rdd.getNumPartitions() == 4
    assert got.schema == src.schema
    assert rows_of(got) == rows_of(src)
    assert got.where(F.col("dt_Ano") == 2010).count() == src.where(F.col("dt_Ano") == 2010).count()
