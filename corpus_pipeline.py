"""Build token files from raw documents: filter toxic text, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Its result is materialized before the next stage starts, so losing an
executor never recomputes an earlier stage.

No stage modifies or truncates text. All but the last preserve any extra columns, regardless of their
names, and empty input produces empty output.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import Benchmark
from millrace.llm.queries import (
    plan_mix,
    read_documents,
    read_training_labels,
    write_tokens,
)
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.toxicity import ToxicityModel
from millrace.session import build_session
from millrace.sources.tables import read_table
from millrace.storage.scratch import materialize, scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on labeled documents and drop all that score 0.5 or more. Null texts are kept."""
    return ToxicityModel.fit(
        docs, read_training_labels(spark, sf_dir, "toxic")
    ).remove_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected component of fingerprints within Hamming distance 4.

    Duplicate rows form one component, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5 percent. Null texts are kept."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its target. Upsampled copies keep their id.

    Documents without a source are treated as one source, and those without words are sampled normally.
    """
    return plan_mix(docs).sample(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids to ORC, and return its position in the files and its checksum.

    Every copy of a duplicated document is written. Null or empty text encodes to just the end token id.
    """
    return write_tokens(docs, output).checksums()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, and publish a ``TokenStore`` at ``output``.

    Without ``output``, the token files go to scratch storage and last until the application ends.
    """
    docs = read_documents(spark, sf_dir)
    output = output or scratch_path(spark, "tokens")
    for name, stage in STAGES:
        stage_path = scratch_path(spark, name)
        options = {"output": output} if stage is encode_tokens else {}
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir, **options), stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder at which the token files are published")
    args = parser.parse_args(argv)
    checksums_df = run(build_session("corpus pipeline"), args.tables, args.output)
    print(
        json.dumps(
            checksums_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens")
            .first()
            .asDict()
        )
    )


if __name__ == "__main__":
    main()
