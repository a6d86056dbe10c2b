"""The operators applied to whole named tables, each with the parameters of a production run.

Every function takes a session and the folder of the tables. Results are one row per document, page
or vector, with digests in place of long contents so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.byte_pairs import read_ranks, with_decoded_bytes, with_token_ids
from reelcast.llm.graphs import stored
from reelcast.llm.language_id import fit_languages, with_language
from reelcast.llm.lexical_search import index_documents, search
from reelcast.llm.mixing import mix_report
from reelcast.llm.pseudonyms import stored_key, with_pseudonyms
from reelcast.llm.quality_rules import fit_rules, with_verdict
from reelcast.llm.samples import use_text_batches
from reelcast.llm.simhash import near_duplicate_classes
from reelcast.llm.similar_vectors import link_vectors
from reelcast.llm.token_files import read_token_files, write_token_files
from reelcast.llm.toxicity import learn_lexicon, with_toxicity
from reelcast.llm.weak_labels import fit_scorer, with_quality
from reelcast.llm.web_archives import read_archives, write_archives
from reelcast.session import scratch_path
from reelcast.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of documents, with batches for Python workers that suit its long texts."""
    use_text_batches(spark)
    return read_table(spark, sf_dir, "documents")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode its ids again: token counts and digests of ids and bytes."""
    ranks = read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = with_token_ids(read_documents(spark, sf_dir).select("doc_id", "text"), ranks).drop("text")
    return with_decoded_bytes(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to binary files in id order and read the files back."""
    folder = scratch_path(spark, "token-files")
    tokenizer = read_ranks(spark, tokenizer_file("byte_bpe_50k.json"))
    write_token_files(read_documents(spark, sf_dir), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def web_archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and read the archives back."""
    folder = scratch_path(spark, "web-archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder, date="2024-06-30T00:00:00Z")
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document: fingerprints over three words, linked at two bits."""
    return near_duplicate_classes(read_documents(spark, sf_dir), distance=2, shingle_words=3)


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the fixed limits and the learned rules."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    trees = fit_rules(docs.join(read_table(spark, sf_dir, "labels").select("doc_id", "quality"), "doc_id"))
    return with_verdict(docs, trees).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the fifth of documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = with_toxicity(docs, learn_lexicon(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all document sources takes of each document."""
    return mix_report(read_documents(spark, sf_dir))


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's whole text with personal values replaced, and how many were."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return with_pseudonyms(docs, key=stored_key(spark), count="n_pseudonyms")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document by the classifier trained on heuristic votes."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return with_quality(docs, fit_scorer(docs)).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and classes of all embeddings whose cosine is 0.98 or more within their label."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"), least=0.98)


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item, from an index of all documents."""
    index = stored(index_documents(read_documents(spark, sf_dir)), "document-index")
    return search(index, read_table(spark, sf_dir, "benchmark"), k=20)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned without the quarter of documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, sf_dir)
    model = fit_languages(docs.select("doc_id", "text", "lang").where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
