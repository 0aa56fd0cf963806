"""Predefined queries on the ``documents`` table of a data directory, with equivalent SQL where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.documents import doc_id
from shoptrail.llm.exact_dedup import find_exact_duplicates
from shoptrail.llm.jaccard_join import find_near_duplicates
from shoptrail.llm.language_id import fit_language_model
from shoptrail.llm.mixing import MixConfig, plan_mix
from shoptrail.llm.packing import pack_sequences
from shoptrail.llm.shingles import JaccardSimilarity
from shoptrail.llm.substring_dedup import remove_repeated_passages
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.tokenizing import ID_TYPE, Vocabulary
from shoptrail.runtime import create_scratch_dir
from shoptrail.sources.tables import table_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_packing_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used to pack training sequences."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One third is ``held_out`` from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(doc_id().cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        doc_id(), is_held_out.alias("held_out"), model.predict().alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the training mix samples from each document."""
    return plan_mix(read_documents(spark, data_dir), TRAINING_MIX)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    token_dir = output_dir or create_scratch_dir(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir),
        token_dir,
        Vocabulary.load("word_bpe_49k.json", end_id=2),
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece with the checksum of its packed token ids."""
    sequences = pack_sequences(
        read_documents(spark, data_dir), load_packing_vocabulary()
    )
    piece_token_ids = F.substring(
        "ids",
        F.col("offset") * ID_TYPE.itemsize + 1,
        F.col("length") * ID_TYPE.itemsize,
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using 4-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), JaccardSimilarity(words=4, threshold=0.85)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
numbered AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS s
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS (
    SELECT x, y FROM shared JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reached(doc_id, x) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, y FROM reached JOIN links USING (x))
SELECT doc_id, n AS n_shingles, min(x) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
