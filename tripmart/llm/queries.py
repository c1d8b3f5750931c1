"""Run each operator with production settings on a folder containing `documents`, `labels` and `benchmark` tables.

Each query returns one verifiable row per document or chunk, with digests in place of token ids, spans and item lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from tripmart.llm import (
    class_model,
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    sharding,
    token_counts,
    token_records,
    toxicity,
)
from tripmart.llm.chosen_path import ChosenPathForest
from tripmart.llm.tokenizing import ID_TYPE, Vocabulary
from tripmart.workspace import resolve_output_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and where to truncate it to fit within `limit` tokens."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", n_bytes.alias("n_bytes")
    )
    vocabulary = Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    prefix_tokens = col("prefix_tokens")
    n_tokens = token_counts.total_tokens(prefix_tokens)
    fitting_chars = when(
        n_tokens > limit, token_counts.longest_prefix_within(prefix_tokens, limit)
    )
    return token_counts.count_prefix_tokens(
        documents, vocabulary, keep=["doc_id", "n_bytes"]
    ).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        fitting_chars.otherwise(size(prefix_tokens)).alias("fitting_chars"),
    )


def write_token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary records, then read back each record's offset, length and checksum."""
    folder = resolve_output_folder(spark, out_dir)
    vocabulary = Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    token_records.write_records(
        read_table(spark, data_dir, "documents"), vocabulary, folder, EOS_TOKEN_ID
    )
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    return token_records.read_records(spark, folder).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def pack_related_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    return build_packed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `documents` into 4,096-token sequences and return each chunk with its token ids and their checksum."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY, tokenizer_dir, documents.sparkSession)
    pieces = packing.pack_by_retrieval(documents, vocabulary, EOS_TOKEN_ID)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark: matched word count, benchmark items and spans."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _listed(col("passages"), "start", "end").alias("passages"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using rules that reject at most 5% of good texts per language."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.apply_quality_rules(documents, labels).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "leniency",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the validated spans."""
    documents = read_table(spark, data_dir, "documents")
    spans = personal_data.detect_pii_spans(
        col("text"), personal_data.fit_span_model(documents)
    )
    validated = F.filter("spans", lambda span: span.validated)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return documents.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *map(count_spans, personal_data.VALIDATED_KINDS),
        sha2(_listed(validated, "kind", "start", "end"), 256).alias("base_sha256"),
        _listed(col("spans"), "kind", "start", "end").alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 85% similarity threshold on five-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), ChosenPathForest(percent=85)
    )


def score_with_word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_in_fold(2, of=7).alias("held_out")
    )
    model = class_model.train_class_model(documents.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return class_model.score_texts(
        documents, model, keep=["doc_id", "held_out"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def assign_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards of nearly equal byte size.

    Adding a shard recomputes all assignments, so `grown_shard` is null.
    """
    return sharding.shard_documents(
        read_table(spark, data_dir, "documents"), shards=24
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the marker words and nearest examples that explain it."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("markers", ",").alias("markers"),
        _listed(col("nearest"), "doc_id", "toxic").alias("nearest"),
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, holding out one of five folds for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_in_fold(0, of=5))
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership deterministically, using the CRC32 of `doc_id` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _listed(structs: Column, *fields: str) -> Column:
    """Serialize an array of structs to a string, separating fields with colons and structs with commas."""
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
