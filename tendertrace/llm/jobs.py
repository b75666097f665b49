"""Jobs that run the text operators on the whole tables of a data folder.

Each job takes ``(spark, root)`` and returns a DataFrame. Tables that a job reads more than once, or
whose computation is costly, are first stored in the session's shared folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.llm import language_model, near_duplicates, nearest, packing, passage_graph, quality_model, quality_rules, repeated_text, sentence_pieces, url_filter, vector_codes, web_archives
from tendertrace.llm.frames import fresh
from tendertrace.plans.workspace import run_dir, stored
from tendertrace.sources.tables import table_path

URL_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = quality_rules.measured(table(spark, root, "documents").select("doc_id", "lang", "source", "text"), "counts")
    judged = quality_rules.judged(stored(docs.drop("text"), "quality-rules"), "counts", "kept")
    return judged.select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines", "counts.n_repeat_words",
        quality_rules.base_failed(F.col("counts")).alias("base_failed"), "kept",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.search(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as eight codebook indexes, with the error made and the error of all vectors with its label."""
    coded, books = vector_codes.compressed(table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded, "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page."""
    return url_filter.judged(table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, then list the records that the archives hold."""
    pages = web_archives.with_revisits(table(spark, root, "pages").select("page_id", "url", "html"), "page_id", "html")
    manifest = web_archives.write_archives(pages, run_dir(spark, "web-archives"), "page_id", "url", "html")
    records = web_archives.read_archives(stored(manifest, "web-archive-manifest"))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def held_out(remainder: int, of: int) -> Column:
    """True for documents kept from training: the CRC-32 of their id as text leaves ``remainder``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a network trained on three quarters of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(~held_out(2, 4))
    net = quality_model.fit(*quality_model.examples(docs, labels, "doc_id", "text", "quality"))
    return quality_model.scored(docs, net, "score").select(
        "doc_id", F.coalesce(held_out(2, 4), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in packed sequences of 4096 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_tokens(table(spark, root, "documents"), file)


def packed_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    pieces = packing.token_pieces(docs, "doc_id", "text", tokenizer_file, end_id=2, digest=True)
    return packing.packed(stored(pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"), "token-pieces"), ["doc_id", "start"])


def sentence_piece_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document, and whether decoding them restores its text."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = sentence_pieces.encoded(table(spark, root, "documents").select("doc_id", "text"), file)
    return sentence_pieces.decoded(ids, file).select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored")
    )


def near_duplicates_of(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to, and its number of links."""
    return near_duplicates.groups(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many bytes lie in passages of 400 bytes that occur elsewhere, and a digest of the rest."""
    docs = repeated_text.numbered(table(spark, root, "documents").select("doc_id", "text"), "doc_id", "row")
    return repeated_text.without_spans(docs, repeated_text.repeated_spans(docs, "row"), "row").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def passages_of_earlier_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in runs of 13 that an earlier document has, and a digest of the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return passage_graph.without_paths(docs, passage_graph.repeated_paths(docs)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, root: str, part_bytes: int = 24 << 20) -> DataFrame:
    """Log probabilities of every document under a model of nine tenths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    unseen = F.coalesce(held_out(0, 10), F.lit(False))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = language_model.fit(docs.where(~unseen), parts=8 + size // part_bytes)
    return language_model.scored(docs, model).select(
        "doc_id", unseen.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


# Stages of the corpus pipeline: each takes the documents that are left and the data folder.


def keep_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    counts, kept = fresh(docs, "_counts"), fresh(docs, "_kept")
    measured = stored(quality_rules.measured(docs, counts), "measured-documents")
    return quality_rules.judged(measured, counts, kept).where(F.col(kept)).select(*docs.columns)


def keep_by_score(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier scores 0.7 or more; it learns from the labelled ones among them and the rejected."""
    score = fresh(docs, "_score")
    labels = table(spark, root, "labels").where(~held_out(2, 4))
    net = quality_model.fit(*quality_model.examples(table(spark, root, "documents"), labels, "doc_id", "text", "quality"))
    return quality_model.scored(docs, net, score).where(F.col(score) >= 0.7).select(*docs.columns)


def pack_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where the tokens of the remaining documents lie in packed sequences."""
    return packed_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id (any one, if ids are null or repeated)."""
    row = fresh(docs, "_row")
    rows = repeated_text.numbered(docs, "doc_id", row)
    found = near_duplicates.groups(rows.select(F.col(row).alias("doc_id"), "text"))
    kept = found.where(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without passages of over 50 words that occur more than once."""
    # Numbered names can't clash with those that the search adds.
    names = [f"given_{i}" for i in range(len(docs.columns))]
    of = dict(zip(docs.columns, names, strict=True))
    text = of["text"]
    rows = repeated_text.numbered(docs.toDF(*names), of["doc_id"], "row")
    cut = repeated_text.without_spans(rows, repeated_text.repeated_word_spans(rows, "row", text), "row", text, words=True)
    cut = cut.withColumn(text, F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col(text)))
    if "n_chars" in of:
        cut = cut.withColumn(of["n_chars"], F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return cut.select(*[F.col(new).alias(old) for old, new in of.items()])
