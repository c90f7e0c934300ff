"""The corpus pipeline: from raw documents to sampled token ids for training.

Each stage takes all rows that the one before it kept, and is written as
Parquet and read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rewardlens.llm.corpus import read_table
from rewardlens.llm.decontamination import drop_contaminated
from rewardlens.llm.exact_dedup import drop_exact_duplicates
from rewardlens.llm.segmentation import encode_kept
from rewardlens.llm.simhash import drop_near_duplicates
from rewardlens.llm.toxicity import drop_toxic
from rewardlens.session import scratch_path

STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
