"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing, encoding.

Every stage processes full texts without truncation and returns an empty DataFrame for empty input.
All stages except the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, struct, when

from marginbook.llm import mixing, pieces, quality, simhash, substrings
from marginbook.llm.queries import SOURCE_WEIGHTS, read_corpus_table, training_labels
from marginbook.llm.rows import unique_column_name
from marginbook.llm.vocabulary import load_vocabulary
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.sinks import write_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranker trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Rows with equal scores, including duplicates, are kept or
    dropped together. All rows are kept unless the labels contain both classes.
    """
    return quality.filter_by_quality(
        docs, quality.fit_ranker(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null texts and texts with no words form one group. Null ids sort last, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents whose words are all removed.

    ``n_chars`` is recomputed for shortened texts. Rows with null text, no words or a null id are
    unchanged. Rows that share an id, including duplicates, are not deduplicated against each other.
    """
    stats_col = unique_column_name(docs, "passages")
    n_removed = col(stats_col)["n_removed"]
    n_words = col(stats_col)["n_words"]
    deduped = substrings.remove_repeated_passages(docs, result_column=stats_col).filter(
        (n_removed == 0) | (n_removed < n_words)
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(n_removed > 0, length("text")).otherwise(col("n_chars"))
        )
    return deduped.drop(stats_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight. Copies keep their ``doc_id``.

    A null source is treated as a separate source. Null texts and texts with no words have zero weight
    and are emitted once per full pass over their source. Duplicate rows are sampled together.
    """
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one SentencePiece encoding per row and verify it with a round-trip decode.

    Rows with the same id and text are numbered from 0 in ``copy_no``. The id and copy number seed the sampler,
    so each copy is segmented independently. Null text yields null pieces, and empty text yields no pieces.
    """
    copy_no = explode(sequence(lit(0), col("count") - 1)).alias("copy_no")
    copies = docs.groupBy("doc_id", "text").count().select("doc_id", "text", copy_no)
    keyed = copies.select(struct("doc_id", "copy_no").alias("copy"), "text")
    encoded = pieces.sample_segmentations(
        keyed, load_vocabulary(), samples=1, id_column="copy"
    )
    return encoded.select("copy.*", "*").drop("copy", "sample_no")


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, each reading the previous stage's Parquet output.

    Stage outputs are written to ``output_dir``, which defaults to a path in the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
