"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Its result
is checkpointed as Parquet in the shared directory, so losing an executor only recomputes part of
one stage. All stages except the last preserve their input columns. Empty input produces empty
output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendscope.llm import exact_dedup, packing, secret_scan, simhash
from spendscope.llm.language import LanguageIdentifier
from spendscope.llm.queries import BYTE_TOKENIZER
from spendscope.llm.tables import run_checkpointed_steps
from spendscope.llm.tokenizing import resolve_tokenizer_path
from spendscope.sources.tables import read_parquet, table_path

# A text batch uses several times its size in executor memory, and Spark's default is 64 MB.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages.

    Texts that are null, empty or contain no letters are also dropped. Labelled and unlabelled
    documents are both classified on their full text, and labels are never modified. A tie between
    languages does not drop a document, and duplicate rows are kept or dropped together.
    """
    _configure_arrow_batch_size(spark)
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the row with the largest id.

    Full texts are compared, and null is treated as empty. Identical rows collapse to one. A row
    with a null id is kept only if none of its duplicates has an id.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep the row with the smallest id in each cluster.

    Fingerprints cover the full text. All null or blank texts form one cluster. Identical rows
    collapse to one. A row with a null id is kept only if no other cluster member has an id.
    """
    _configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for modified texts. No rows are dropped.

    Null and empty texts are unchanged, long texts are scanned in full, and duplicate rows are
    redacted identically. Overlapping spans are replaced by a single mask.
    """
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only the EOS token, and long texts are split. Duplicate rows are
    each packed, chunks of equal length keep their order, and other columns are ignored.
    """
    _configure_arrow_batch_size(spark)
    return packing.pack_pieces(
        packing.chunk_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's checkpoint is deleted once the next stage has written its own.
    """
    docs = read_parquet(
        spark, table_path(sf_dir, "documents"), ["doc_id", "text", "lang"]
    )
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    batch_size_was_set = spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is not None
    try:
        return run_checkpointed_steps(docs, steps)
    finally:
        if not batch_size_was_set:
            spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to `BATCH_BYTES` unless the session already configures it."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
