"""Queries that run each corpus operator on a full table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from larderlab.llm import (
    licences,
    near_duplicates,
    nearest,
    packing,
    pieces,
    repeats,
    toxicity,
)
from larderlab.llm.byte_pairs import resolve_tokenizer_path
from larderlab.llm.token_counts import count_tokens
from larderlab.llm.top_k import exact_top_k
from larderlab.runtime import resolve_output_dir

# Tokenizer file names, relative to the tokenizer directory.
BYTE_PAIRS = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"

CONTEXT_TOKENS = 4096

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return toxicity.train_toxicity(documents, labels.filter(~held_out()))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and list each piece with its checksum."""
    documents = read_table(spark, data_dir, "documents")
    packed = packing.pack_documents(
        documents, resolve_tokenizer_path(BYTE_PAIRS, tokenizer_dir)
    )
    return packed.select(*PIECE_COLUMNS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-grams, and hash the remaining text."""
    deduplicated = repeats.find_repeats(read_table(spark, data_dir, "documents"))
    normalised = regexp_replace(
        coalesce("text", lit("")), r"(?:[\t-\r]| (?=[ \t-\r]))\s*", " "
    )
    text_hash = sha2(trim(normalised), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the 10 nearest neighbours for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 100 == 0)
    return nearest.search_index(nearest.build_index(embeddings), queries, k=10)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in every document, and classify them by licence family."""
    documents = read_table(spark, data_dir, "documents")
    return licences.scan_licences(documents, licences.train_licence_model(documents))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 1/256, and find the top 5 inner products per id divisible by 50."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return exact_top_k(quantized, quantized.filter(col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        size("sentences").alias("n_offending"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash the ids and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCE_PIECES, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    return pieces.encode_pieces(
        documents, model_path, add_end=True, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document, cached in ``output_dir``, and flag those over the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCE_PIECES, tokenizer_dir),
        f"{resolve_output_dir(spark, output_dir)}/token_counts",
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of 4-word shingles, and flag each group's first."""
    config = near_duplicates.SimilarityConfig(shingle_words=4, percent=80)
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(documents, config).drop("registers")
