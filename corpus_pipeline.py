"""Filter and deduplicate raw documents, then compute their layout in packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the output of the previous one. Its result is written as Parquet and read
back, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.line_dedup import drop_shared_lines
from barsmith.llm.near_dedup import drop_near_duplicates
from barsmith.llm.packing import pack_documents
from barsmith.llm.quality import fit_quality
from barsmith.llm.tables import DOCUMENTS, LABELS, TOKENIZER_FILE, tokenizer_path
from barsmith.llm.toxicity import fit_toxicity
from barsmith.session import build_session
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_toxicity(
        read_table(spark, sf_dir, DOCUMENTS), read_table(spark, sf_dir, LABELS)
    )
    return model.drop_toxic(docs)


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and wordless documents using a weakly supervised model fit on ``docs``."""
    return fit_quality(docs).drop_poor(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents. Documents left empty are kept."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 2,048 tokens."""
    return pack_documents(docs, tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
