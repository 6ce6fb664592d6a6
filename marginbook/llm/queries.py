"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from marginbook.llm import (
    clustering,
    collocations,
    mixing,
    neighbours,
    pieces,
    quality,
    repetition,
    sharding,
    simhash,
    substrings,
    templates,
    urls,
    warc,
)
from marginbook.llm.rows import repeat_rows
from marginbook.llm.vocabulary import load_vocabulary
from marginbook.llm.words import single_spaced
from marginbook.sources.scratch import materialize, new_scratch_path

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5
QUERY_ID_MODULUS = 100
URL_RULES = (
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
SCRIPTS_AND_TAGS = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*+>?"


def statement(name: str) -> str:
    """Load a query's equivalent DuckDB SQL, which reads views named after the tables. Not every query has one."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents into eight shuffled shards of equal row counts, and return a per-row manifest.

    A null text is treated as empty, so its size is 1 and its checksum 0.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        documents, output_dir or new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.evaluate_repetition(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "repetition.*")


def sampled_segmentations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece encodings of each document, and validate each by decoding it."""
    return pieces.sample_segmentations(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's template boilerplate."""
    extracted = templates.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, and return each page's metadata as read back by the recovery reader."""
    output_dir = output_dir or new_scratch_path(spark, "warc")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{output_dir}/archives"
    )
    records, gaps = warc.recover_archives(
        spark, f"{output_dir}/archives", f"{output_dir}/index", keep_payloads=False
    )
    if not gaps.isEmpty():
        raise OSError(
            f"the archives were damaged after writing; the gaps are logged in {output_dir}/index"
        )
    return warc.resolve_revisits(records).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2, 1."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    n_sampled_words = col("size") * col("copies")
    return repeat_rows(plan, "occurrences").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
        "inclusion",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = quality.score_documents(
        documents, quality.fit_ranker(documents, training_labels(spark, data_dir))
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "strength"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(single_spaced("text"), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "passages.n_words", "passages.n_removed", digest
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    matches = neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
    )
    return matches.withColumnsRenamed({"id": "vec_id", "distance": "score"})


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, excluding those subsumed by longer ones."""
    return collocations.mine_collocations(
        read_corpus_table(spark, data_dir, "documents")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 16 clusters fitted in three iterations, adding the inertia and centroid digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = clustering.fit_clusters(embeddings)
    assigned = clustering.with_inertia(clustering.assign_clusters(embeddings, model))
    digest = lit(model.digests()).cast("array<string>")[col("cluster")]
    return assigned.withColumnRenamed("id", "vec_id").withColumn(
        "centroid_sha256", digest
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL: by ``URL_RULES``, or else by its path's template.

    Templates learn from what was fetched. A page is bad if the quality rules reject its visible
    text, and one without html has no label.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    evaluated = repetition.evaluate_repetition(
        pages.select(
            "page_id",
            "url",
            regexp_replace("html", SCRIPTS_AND_TAGS, " ").alias("text"),
        )
    )
    is_bad = when(col("text").isNotNull(), ~col("repetition.kept"))
    classified = urls.classify_urls(
        materialize(evaluated.select("page_id", "url", is_bad.alias("is_bad"))),
        URL_RULES,
    )
    return classified.select("page_id", "url_filter.*")
