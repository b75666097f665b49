"""Raw sanction registry snapshots.

The registries publish ``;``-separated ISO-8859-1 text with a header row,
usually inside a ZIP archive per daily snapshot. Plain text files are read by
Spark's CSV reader, split across tasks. ZIP archives cannot be split, so each
archive is decoded by one task with ``mapInPandas``, a chunk of rows at a time;
parallelism comes from the number of archives, and the task numbers the rows in
file order.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Header names of the published registry files and the column names used here.
REGISTRY_HEADERS = {
    "TIPO DE PESSOA": "tipo_pessoa",
    "CPF OU CNPJ DO SANCIONADO": "cpf_cnpj_sancionado",
    "NOME INFORMADO PELO ÓRGÃO SANCIONADOR": "nome_informado_orgao",
    "RAZÃO SOCIAL - CADASTRO RECEITA": "razao_social_receita",
    "NÚMERO DO PROCESSO": "numero_processo",
    "CATEGORIA DA SANÇÃO": "categoria_sancao",
    "DATA INÍCIO SANÇÃO": "data_inicio_sancao",
    "DATA FINAL SANÇÃO": "data_final_sancao",
    "ÓRGÃO SANCIONADOR": "orgao_sancionador",
    "UF ÓRGÃO SANCIONADOR": "uf_orgao_sancionador",
    "VALOR DA MULTA": "valor_multa",
}

SNAPSHOT_COLUMNS = list(dict.fromkeys(REGISTRY_HEADERS.values()))

_SNAPSHOT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SNAPSHOT_COLUMNS]
    + [StructField("source_file", StringType()), StructField("source_row", LongType())]
)


def _canonical(header: str) -> str:
    name = header.strip().strip('"').strip()
    return REGISTRY_HEADERS.get(name.upper(), REGISTRY_HEADERS.get(name, name))


def _rename_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[_canonical(c) for c in df.columns])


def _select_snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in SNAPSHOT_COLUMNS],
        *[c for c in ("source_file", "source_row") if c in df.columns],
    )


def read_sanction_text(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read ``;``-separated registry text files (a file, folder or glob) by column name.

    Quoted fields may contain the separator. All values stay text; the file a
    row came from is kept in ``source_file``.
    """
    # Spark takes the columns of many files from one of them, so files are read together by their header.
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), "value", F.col("_metadata.file_block_start").alias("at"))
    numbered = lines.withColumn("n", F.monotonically_increasing_id())
    headers = numbered.groupBy("file").agg(F.min_by("value", F.struct("at", "n")).alias("header"))
    layouts = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    reader = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    tables = [
        _select_snapshot_columns(_rename_columns(reader.csv(layout["files"])).withColumn("source_file", F.input_file_name()))
        for layout in sorted(layouts, key=lambda x: x["header"])
    ]
    return reduce(DataFrame.unionByName, tables)


def _decode_archives(encoding: str, rows_at_once: int = 50_000):
    """Decode archives in chunks of rows, so a task never holds the text of a whole archive."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in sorted(n for n in archive.namelist() if not n.endswith("/")):
                        text = io.TextIOWrapper(archive.open(member), encoding, newline="")
                        chunks = pd.read_csv(
                            text, sep=";", dtype=str, keep_default_na=False, na_values=[], quotechar='"',
                            chunksize=rows_at_once,
                        )
                        done = 0
                        for frame in chunks:
                            frame.columns = [_canonical(c) for c in frame.columns]
                            out = frame.reindex(columns=SNAPSHOT_COLUMNS).astype(object)
                            out = out.where(out.notna(), None)
                            out["source_file"] = f"{path}!{member}"
                            out["source_row"] = range(done + 1, done + len(out) + 1)
                            done += len(out)
                            yield out

    return decode


def read_sanction_archives(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read registry snapshots delivered as ZIP archives (a folder or glob of ``*.zip``).

    Each archive is decoded by one task; rows keep their file order in
    ``source_row`` so that first-row rules stay deterministic.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_decode_archives(encoding), schema=_SNAPSHOT_SCHEMA)


def read_sanction_snapshots(
    spark: SparkSession, path: str, fmt: str = "csv", encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read raw registry snapshots as text (``fmt='csv'``) or ZIP archives (``fmt='zip'``)."""
    if fmt == "zip":
        return read_sanction_archives(spark, path, encoding)
    if fmt == "csv":
        return read_sanction_text(spark, path, encoding)
    raise ValueError(f"unknown snapshot format {fmt!r}")
