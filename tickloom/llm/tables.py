"""Readers for the input tables of the corpus queries.

Columns by table: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.frames import hash_sample, measured

# Hold out 20% of the documents from all model training so that they can be used to measure accuracy.
HOLDOUT_CONDITION = "(crc32(binary(string(doc_id))) % 5 = 0)"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it if it has too few partitions, since row processing costs more than a shuffle."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def sample_training_documents(
    spark: SparkSession, data_dir: str, sample_size: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to roughly ``sample_size`` labelled documents outside the holdout set."""
    labels_df = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .dropna()
    )
    sampled_df = measured(
        hash_sample(labels_df.filter(f"NOT {HOLDOUT_CONDITION}"), "doc_id", sample_size)
    )
    return (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", "text")
        .join(sampled_df, "doc_id")
        .drop("doc_id")
    )
