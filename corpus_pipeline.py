"""Process a corpus of raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the labels and benchmark. Each result is materialized
to shared storage and read back, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.corpus import read_table, resolve_vocabulary_path
from tarmac.llm.decontamination import drop_contaminated, find_contamination
from tarmac.llm.jaccard import drop_near_duplicates
from tarmac.llm.packing import pack_documents
from tarmac.llm.secret_scan import redact_secrets
from tarmac.llm.toxicity import corpus_toxicity_model, drop_toxic
from tarmac.session import build_session
from tarmac.storage.scratch import ScratchSpace
from tarmac.workspace import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the surrounding text may leak answers."""
    return drop_contaminated(
        find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials by replacing each with a placeholder."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 token IDs."""
    return pack_documents(docs, resolve_vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the corpus in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    output_dir = new_run_dir(spark, last_name)
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store("documents", stage(spark, docs, sf_dir)).rows
        last_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def main() -> None:
    """Run the pipeline and write the sequences to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the sequences, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
