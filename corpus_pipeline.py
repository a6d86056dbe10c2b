"""From raw documents to the token ids of a training mix.

Each stage takes what the one before it kept, as a table with the columns of ``documents``; its result
is written to the shared scratch folder before the next one starts, so a lost executor costs one stage
at most. The last stage returns token ids in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.byte_pairs import read_ranks, with_token_ids
from reelcast.llm.graphs import stored
from reelcast.llm.mixing import mix_documents
from reelcast.llm.pseudonyms import stored_key, with_pseudonyms
from reelcast.llm.quality_rules import fit_rules, with_verdict
from reelcast.llm.queries import tokenizer_file
from reelcast.llm.samples import use_text_batches
from reelcast.llm.simhash import drop_near_duplicates
from reelcast.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Keep the column n_chars true after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or the rules learned from labelled documents."""
    use_text_batches(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    return with_verdict(docs, fit_rules(docs.join(labels, "doc_id"))).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, distance=2, shingle_words=3)


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return _recounted(with_pseudonyms(docs, key=stored_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of each source to its target; a document can come once for each pass."""
    return _recounted(mix_documents(docs))


def make_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts of the mix."""
    return with_token_ids(docs, read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("personal values", hide_personal_values),
    ("source mix", mix_sources),
    ("token ids", make_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
