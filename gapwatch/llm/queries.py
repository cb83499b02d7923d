"""Report queries that run each production operator on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from gapwatch.llm.bpe import BytePairTokenizer, encode_documents
from gapwatch.llm.corpus import in_fold, load
from gapwatch.llm.lm_scoring import score_with_language_model
from gapwatch.llm.mixing import MixtureConfig, plan_mix
from gapwatch.llm.perplexity import PerplexityModel, classify_by_perplexity
from gapwatch.llm.quality_rules import apply_quality_rules
from gapwatch.llm.simhash import group_near_duplicates
from gapwatch.llm.suffix_dedup import MIN_REPEAT_WORDS, find_repeated_spans
from gapwatch.llm.toxicity import score_toxicity, train_toxicity
from gapwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rule_table,
)

MIXTURE = MixtureConfig(weights=(5, 2, 1))
URL_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)
# Folds held out from training for model evaluation.
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)


def _total_span_bytes(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(load(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(TOXICITY_TEST_FOLD)
    model = train_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-span statistics and a digest of its deduplicated text.

    ``n_passage_bytes`` counts the bytes in repeated passages of over 50 words, of any byte length.
    """
    doc_spans = find_repeated_spans(
        load(spark, data_dir, "documents"), words=MIN_REPEAT_WORDS
    )
    removed_bytes = _total_span_bytes("spans")
    return doc_spans.select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
        _total_span_bytes("word_spans").alias("n_passage_bytes"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule."""
    return apply_url_rules(
        load(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on all but the held-out fold."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    scored = score_with_language_model(docs, docs.filter(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer.from_file()
    encoded = encode_documents(load(spark, data_dir, "documents"), tokenizer)
    return encoded.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(tokenizer.decode("ids")).alias("decoded_sha256"),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes a perplexity filter trained on trusted documents."""
    docs = load(spark, data_dir, "documents")
    return classify_by_perplexity(
        docs, PerplexityModel(docs, load(spark, data_dir, "labels"))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the word and compression rules."""
    return apply_quality_rules(load(spark, data_dir, "documents"))
