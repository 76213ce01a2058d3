"""The corpus jobs over a folder of tables, each taking the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismic_lake.llm.benchmarks import find_benchmark_items
from seismic_lake.llm.exact_duplicates import exact_duplicates
from seismic_lake.llm.hosts import judge_pages
from seismic_lake.llm.language_model import score_texts
from seismic_lake.llm.mixing import mix_documents
from seismic_lake.llm.near_duplicates import near_duplicate_groups
from seismic_lake.llm.passages import remove_repeated_passages
from seismic_lake.llm.phrases import collocations
from seismic_lake.llm.quality import train_quality_model, with_quality_score
from seismic_lake.llm.tokens import token_shard_documents, write_token_shards
from seismic_lake.llm.top_matches import top_matches
from seismic_lake.llm.warc import read_archives, write_archives
from seismic_lake.llm.whitening import fit_whitening, identity_error, with_whitened
from seismic_lake.sources.tables import materialize, read_table

#: Host, path and verdict: a top-level domain blocked but for one site's English pages, and two language sections.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
QUALITY_THRESHOLD = 0.7
#: Long documents get three fifths of the words, and English half of either part.
MIXTURE_LEVELS = ["form", "lang", "source"]
MIXTURE_WEIGHTS = {("long",): 3.0, ("short",): 2.0} | {(form, "en"): 3.0 for form in ("long", "short")}
MIXTURE_SHARE = 0.8
#: How often a training run may repeat a small group with a large weight.
MIXTURE_EPOCHS = 4


def _remainder(n: int) -> Column:
    """A fixed fold of a document: the CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page allowed or blocked by URL rules or by its host's place in the link graph."""
    return judge_pages(read_table(spark, root, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    model = train_quality_model(docs, read_table(spark, root, "labels").where(_remainder(4) != 2))
    return with_quality_score(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents hold, as counts and a digest of the words left."""
    out = remove_repeated_passages(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text up to white space, and the one of each that stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by an overlap of three quarters of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write documents as packed token shards and read back each one's place, length and checksum.

    The folder of tokenizer files defaults to the one TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return token_shard_documents(write_token_shards(docs, tokenizer, end_id=2))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed token shards."""
    return packed_tokens(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC records, repeated payloads once, and read back from the archives."""
    return read_archives(write_archives(read_table(spark, root, "pages"))).drop("payload", "url")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or re-parameterised."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def mixed_documents(docs: DataFrame, epochs: int = 1) -> DataFrame:
    """As many words as four fifths of the documents hold, mixed to the weights above.

    Returns ``document``, the row as it was, its ``form`` and its ``epoch``; a
    document comes ``epochs`` times at most.
    """
    form = F.when(F.octet_length("text") >= 4000, "long").otherwise("short")
    rows = docs.select("doc_id", "text", "lang", "source", form.alias("form"), F.struct(*docs.columns).alias("document"))
    return mix_documents(rows, MIXTURE_LEVELS, MIXTURE_WEIGHTS, MIXTURE_SHARE, seed=8, epochs=epochs).select("document", "form", "epoch")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents a training run takes when form, language and source are mixed to target weights."""
    mixed = mixed_documents(read_table(spark, root, "documents").select("doc_id", "text", "lang", "source"), MIXTURE_EPOCHS)
    return mixed.select("document.doc_id", "form", "document.lang", "document.source", "epoch")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under models learned from nine tenths of them."""
    scores = score_texts(read_table(spark, root, "documents"), _remainder(10) != 0)
    return scores.withColumn("held_out", _remainder(10) == 0)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the quality model does not reject, with their columns as they are."""
    scored = with_quality_score(docs, train_quality_model(docs, labels), "_quality")
    return scored.where(F.col("_quality") >= QUALITY_THRESHOLD).select(*docs.columns)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates; rows that repeat its id stay with it."""
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def uncontaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.join(find_benchmark_items(docs, items).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def _whole_vectors(spark: SparkSession, root: str, steps: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and ``vector`` of the embeddings, each component in whole ``1 / steps`` and moved by ``shift``.

    Vectors that are null or hold a null or a number that is not finite are left out.
    """
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = read_table(spark, root, "embeddings").where(F.col("embedding").isNotNull() & ~F.exists("embedding", broken))
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps) + shift).alias("vector"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth id, over all embeddings."""
    items = _whole_vectors(spark, root, 256).withColumnRenamed("vec_id", "id")
    return top_matches(items.where(F.col("id") % 50 == 0), items, 5).select("query_id", "rank", F.col("item_id").alias("vec_id"), "score")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 main axes of the distinct ones, with what each axis explains and how well it is whitened."""
    rows = _whole_vectors(spark, root, 64, 1_000_000)
    distinct = materialize(rows.select("vector").distinct(), "distinct_vectors")
    model = fit_whitening(distinct, "vector", 16)
    error = identity_error(with_whitened(distinct, "vector", model, "white"), "white")
    # Squares of n * x - sums are exact whole numbers; one that passes 64 bits gives null.
    distance = F.zip_with("vector", F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>"), lambda x, s: F.coalesce(x, F.lit(0)) * model.n - s)
    deviation = F.aggregate(distance, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    white = with_whitened(rows.withColumn("deviation", deviation), "vector", model, "white")
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("white").alias("axis", "whitened")).select(
        "vec_id", (F.col("axis") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("axis")).alias("explained"), F.lit(error).alias("identity_error"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two and three words, from all documents."""
    return collocations(read_table(spark, root, "documents"))
