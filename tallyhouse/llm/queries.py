"""Queries that run each corpus operator on its full table, as functions of ``(spark, data_dir)``.

Where a query can be expressed in SQL, the constant next to it is a brute-force DuckDB reference.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import with_lookup, words
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.languages import LanguageModel
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.mixing import SourceMixer
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import DecisionList
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.similar_vectors import find_similar_vectors
from tallyhouse.llm.substrings import deduplicate_substrings
from tallyhouse.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tallyhouse.workspace import generate_work_path

#: Mixing weights, assigned round-robin to sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)

#: Phrases that explicitly name one of the four most common licences.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 byte-balanced shards clustered by language, source and size; return their rows."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + 1
    docs = DOCUMENTS.read(spark, data_dir)
    output_path = generate_work_path(spark, "shards")
    sharded_df = write_shards(
        docs, output_path, ["lang", "source", size], size=size, shards=16
    )
    return sharded_df.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions_df = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``BASE_PHRASES`` match positions and all detected licences."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(DOCUMENTS.read_spread(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_notices["license"])), ","
        ).alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        "score",
        "terms",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: 50+ words, at most half repeated, and rejected by no learned rule."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    classified_df = DecisionList.fit(docs, LABELS.read(spark, data_dir)).apply(docs)
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return classified_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "rejected_by",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every previously seen 20-word span and return a digest of the remaining words."""
    deduped_df = deduplicate_substrings(DOCUMENTS.read(spark, data_dir), window=20)
    digest = F.sha2(F.concat_ws(" ", words("text")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS run_words
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, run_words = 20
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by ``SOURCE_WEIGHTS`` to the corpus word count; report usage per document."""
    mixer = SourceMixer(DOCUMENTS.read(spark, data_dir))
    targets = mixer.targets(dict(zip(mixer.sizes, cycle(SOURCE_WEIGHTS))), max_epochs=3)
    token_counts_df = mixer.tokens_taken(mixer.schedule(targets))
    return with_lookup(
        token_counts_df, "of", mixer.per_source(targets), source=F.col("source")
    ).select("doc_id", "size", "of.source_size", "of.target", "taken", "source")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle Jaccard >= 0.85; mark each lowest id as kept."""
    clusters_df = find_near_duplicates(DOCUMENTS.read(spark, data_dir), threshold=0.85)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DEDUP_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.98; mark each lowest id as kept."""
    clusters_df = find_similar_vectors(
        EMBEDDINGS.read(spark, data_dir), threshold=0.98, within="label"
    )
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted_df = extract_main_text(PAGES.read_spread(spark, data_dir))
    n_chars = F.length("text").cast("long")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-word sequences, each with up to 4 sources and no repeated text."""
    return pack_documents(DOCUMENTS.read(spark, data_dir), capacity=2048, max_sources=4)
